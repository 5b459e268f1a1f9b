SELECT customer_segment, count(*) AS total_customers, avg(monetary) AS avg_spend, sum(monetary) AS total_revenue
FROM {rfm_segments}
GROUP BY ALL ORDER BY total_revenue DESC, customer_segment
