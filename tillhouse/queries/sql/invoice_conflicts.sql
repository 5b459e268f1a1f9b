SELECT invoice_no, count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT country) AS country_count,
       count(DISTINCT invoice_timestamp) AS timestamp_count,
       count(DISTINCT is_cancellation) = 2 AS mixed_cancellation
FROM {silver_clean} WHERE invoice_no IS NOT NULL
GROUP BY invoice_no HAVING customer_count > 1 OR country_count > 1 OR timestamp_count > 1 OR mixed_cancellation
