WITH deliveries AS (SELECT *, received_at - invoicedate AS delay FROM invoice_feed)
SELECT received_at::DATE AS received_day, count(*) AS deliveries, count(DISTINCT line_id) AS line_count,
       count(DISTINCT line_id) FILTER (invoicedate IS NULL) AS undated,
       count(DISTINCT line_id) FILTER (invoicedate > received_at) AS future_dated,
       count(DISTINCT line_id) FILTER (delay BETWEEN INTERVAL 0 HOUR AND INTERVAL 1 HOUR) AS within_hour,
       count(DISTINCT line_id) FILTER (delay > INTERVAL 1 HOUR AND delay <= INTERVAL 1 DAY) AS within_day,
       count(DISTINCT line_id) FILTER (delay > INTERVAL 1 DAY AND delay <= INTERVAL 30 DAY) AS within_30_days,
       count(DISTINCT line_id) FILTER (delay > INTERVAL 30 DAY) AS later,
       max(received_at::DATE - invoicedate::DATE) AS max_delay_days
FROM deliveries GROUP BY received_day
