SELECT invoice_day, coalesce(segments.customer_segment, 'Unscored') AS customer_segment,
       coalesce(sum(amount), 0)::DOUBLE AS total_revenue,
       count(DISTINCT invoice_no) AS total_orders, count(DISTINCT customer_id) AS active_customers
FROM {feed_lines} LEFT JOIN {rfm_segments} AS segments USING (customer_id)
WHERE invoice_day IS NOT NULL GROUP BY ALL
