SELECT *, sum(total_spend) OVER (ORDER BY spend_percentile) / sum(total_spend) OVER () AS cumulative_share
FROM (
    SELECT spend_percentile, count(*) AS customer_count, min(monetary) AS min_spend, max(monetary) AS max_spend,
           sum(monetary::DECIMAL(18, 2))::DOUBLE AS total_spend
    FROM (SELECT *, ntile(100) OVER (ORDER BY monetary DESC, customer_id) AS spend_percentile FROM {rfm_metrics})
    GROUP BY ALL
)
