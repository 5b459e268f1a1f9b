SELECT invoice_day,
       row_number() OVER (PARTITION BY invoice_day ORDER BY total_revenue DESC, product_name) AS product_rank,
       product_name, units_sold, total_revenue
FROM (
    SELECT invoice_day, product_name,
           coalesce(sum(quantity), 0)::BIGINT AS units_sold, coalesce(sum(amount), 0)::DOUBLE AS total_revenue
    FROM {feed_lines} LEFT JOIN {dim_products} USING (stock_code)
    WHERE invoice_day IS NOT NULL AND stock_code IS NOT NULL GROUP BY ALL
)
QUALIFY product_rank <= 10
