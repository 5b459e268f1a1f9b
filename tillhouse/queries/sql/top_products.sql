SELECT product_name, sum(quantity)::BIGINT AS units_sold, sum(amount)::DOUBLE AS total_revenue
FROM {named_lines}
GROUP BY ALL ORDER BY total_revenue DESC NULLS LAST, product_name NULLS LAST LIMIT 10
