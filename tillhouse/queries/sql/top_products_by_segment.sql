SELECT customer_segment,
       row_number() OVER (PARTITION BY customer_segment ORDER BY total_revenue DESC, product_name) AS product_rank,
       product_name, units_sold, total_revenue, customer_count
FROM (
    SELECT customer_segment, product_name, count(DISTINCT customer_id) AS customer_count,
           coalesce(sum(quantity), 0)::BIGINT AS units_sold, coalesce(sum(amount), 0)::DOUBLE AS total_revenue
    FROM {named_lines} JOIN {rfm_segments} USING (customer_id) GROUP BY ALL
)
QUALIFY product_rank <= 10
