SELECT stock_code, product_description, count(*) AS line_count,
       count(*) / sum(count(*)) OVER (PARTITION BY stock_code) AS line_share,
       min(invoice_timestamp) AS first_seen, max(invoice_timestamp) AS last_seen,
       row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, product_description) = 1 AS is_chosen
FROM {silver_clean} WHERE stock_code IS NOT NULL AND product_description IS NOT NULL
GROUP BY stock_code, product_description
QUALIFY count(*) OVER (PARTITION BY stock_code) > 1
