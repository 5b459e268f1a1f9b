SELECT country, invoice_month,
       row_number() OVER (PARTITION BY country, invoice_month ORDER BY total_revenue DESC, product_name)
           AS product_rank,
       product_name, units_sold, total_revenue
FROM (
    SELECT country, invoice_month, product_name,
           coalesce(sum(quantity), 0)::BIGINT AS units_sold, coalesce(sum(amount), 0)::DOUBLE AS total_revenue
    FROM {named_lines} WHERE invoice_month IS NOT NULL GROUP BY ALL
)
QUALIFY product_rank <= 10
