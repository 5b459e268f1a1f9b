WITH customers AS (SELECT *, count(customer_id) OVER (PARTITION BY customer_id) AS holders FROM {dim_customers}),
products AS (SELECT *, count(stock_code) OVER (PARTITION BY stock_code) AS holders FROM {dim_products}),
facts AS (
    SELECT *, customer_id IN (SELECT customer_id FROM customers) AS has_customer,
              stock_code IN (SELECT stock_code FROM products) AS has_product
    FROM {fact_sales}
)
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'customer_key' AS check_name, count(*) AS rows_checked, count(*) FILTER (holders <> 1) AS violations
    FROM customers
    UNION ALL SELECT 'customer_country', count(*), count(*) - count(country) FROM customers
    UNION ALL SELECT 'product_key', count(*), count(*) FILTER (holders <> 1) FROM products
    UNION ALL SELECT 'product_name', count(*), count(*) - count(nullif(product_name, '')) FROM products
    UNION ALL SELECT 'fact_customer', count(*), count(*) FILTER (has_customer IS NOT TRUE) FROM facts
    UNION ALL SELECT 'fact_product', count(*), count(*) FILTER (has_product IS NOT TRUE) FROM facts
    UNION ALL SELECT 'fact_invoice', count(*), count(*) - count(invoice_no) FROM facts
    UNION ALL SELECT 'fact_timestamp', count(*), count(*) - count(invoice_timestamp) FROM facts
    UNION ALL SELECT 'fact_amount', count(*), count(*) - count(total_amount) FROM facts
)
