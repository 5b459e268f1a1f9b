-- The columns, rows and money total of each gold table.
SELECT 'dim_customers' AS table_name,
       'customer_id,country,first_order_timestamp,last_order_timestamp,total_orders,lifetime_spend' AS column_names,
       count(*) AS row_count,
       coalesce(sum(lifetime_spend::DECIMAL(18, 2)), 0)::DOUBLE AS control_total
FROM {dim_customers}
UNION ALL
SELECT 'dim_products', 'stock_code,product_name,avg_unit_price', count(*),
       coalesce(sum(avg_unit_price::DECIMAL(18, 2)), 0)::DOUBLE
FROM {dim_products}
UNION ALL
SELECT 'fact_sales',
       'invoice_no,customer_id,stock_code,invoice_timestamp,quantity,unit_price,total_amount,is_cancellation',
       count(*), coalesce(sum(amount), 0)::DOUBLE
FROM {clean_lines}
