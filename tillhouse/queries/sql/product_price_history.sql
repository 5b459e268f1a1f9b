WITH daily AS (
    SELECT DISTINCT ON (stock_code, invoice_day) stock_code, invoice_day, unit_price
    FROM {clean_lines} WHERE NOT is_cancellation AND stock_code IS NOT NULL AND invoice_day IS NOT NULL
    GROUP BY stock_code, invoice_day, unit_price ORDER BY count(*) DESC, unit_price
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY invoice_day)
              - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY invoice_day) AS island
    FROM daily
),
runs AS (
    SELECT stock_code, unit_price, island, min(invoice_day) AS valid_from, count(*) AS selling_days
    FROM islands GROUP BY ALL
)
SELECT stock_code, valid_from, lead(valid_from) OVER in_order AS valid_to,
       unit_price, lag(unit_price) OVER in_order AS previous_price, selling_days
FROM runs
WINDOW in_order AS (PARTITION BY stock_code ORDER BY valid_from)
