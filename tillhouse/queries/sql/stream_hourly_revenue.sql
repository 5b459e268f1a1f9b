SELECT date_trunc('hour', invoice_timestamp) AS hour_start, country,
       count(*) FILTER (NOT late) AS on_time_lines,
       coalesce(sum(amount) FILTER (NOT late), 0)::DOUBLE AS on_time_revenue,
       count(*) FILTER (late) AS late_lines, coalesce(sum(amount) FILTER (late), 0)::DOUBLE AS late_revenue
FROM (SELECT *, received_at > invoice_timestamp + INTERVAL 24 HOUR AS late FROM {feed_lines})
WHERE invoice_timestamp IS NOT NULL GROUP BY ALL
