WITH everything AS {history_and_feed}
SELECT customer_id, earlier.customer_segment AS old_segment, later.customer_segment AS new_segment,
       later.recency_days, later.frequency, later.monetary
FROM {rfm_segments} AS earlier
FULL JOIN (WITH invoice_lines AS (FROM everything) FROM {rfm_segments}) AS later USING (customer_id)
WHERE old_segment IS DISTINCT FROM new_segment
