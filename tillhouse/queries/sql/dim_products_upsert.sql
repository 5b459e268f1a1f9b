WITH everything AS {history_and_feed},
fed AS (SELECT DISTINCT stock_code AS code FROM {feed_lines}),
known AS (SELECT DISTINCT stock_code AS code FROM {silver_clean})
SELECT *,
       CASE WHEN NOT EXISTS (FROM fed WHERE code IS NOT DISTINCT FROM stock_code) THEN 'kept'
            WHEN EXISTS (FROM known WHERE code IS NOT DISTINCT FROM stock_code) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM (WITH invoice_lines AS (FROM everything) FROM {dim_products})
