WITH everything AS {history_and_feed}
SELECT *,
       CASE WHEN customer_id NOT IN (SELECT customer_id FROM {feed_lines}) THEN 'kept'
            WHEN customer_id IN (SELECT customer_id FROM {silver_clean}) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM (WITH invoice_lines AS (FROM everything) FROM {dim_customers})
