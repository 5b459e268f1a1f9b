SELECT customer_segment, count(*) AS total_customers,
       round(sum(recency_days)::DOUBLE / count(recency_days) * 10) / 10 AS avg_recency_days,
       round(sum(frequency)::DOUBLE / count(*) * 10) / 10 AS avg_orders,
       round(sum(monetary::DECIMAL(18, 2))::DOUBLE / count(*) * 100) / 100 AS avg_lifetime_spend,
       sum(monetary::DECIMAL(18, 2))::DOUBLE AS total_revenue
FROM {rfm_segments}
GROUP BY ALL ORDER BY total_revenue DESC, customer_segment
