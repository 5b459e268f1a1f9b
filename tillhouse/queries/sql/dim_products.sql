WITH sold AS {silver_clean},
usual AS (
    SELECT DISTINCT ON (stock_code) stock_code, product_description AS product_name
    FROM sold WHERE product_description IS NOT NULL
    GROUP BY stock_code, product_description ORDER BY count(*) DESC, product_description
)
SELECT sold.stock_code, product_name,
       round(sum(unit_price::DECIMAL(30, 6))::DOUBLE / count(*) * 100) / 100 AS avg_unit_price
FROM sold LEFT JOIN usual ON sold.stock_code IS NOT DISTINCT FROM usual.stock_code
GROUP BY ALL
