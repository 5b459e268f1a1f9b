-- The rows, customers and money total of every stored table.
SELECT 'bronze' AS table_name, count(*) AS row_count,
       count(DISTINCT round_even(customerid, 0)) FILTER (abs(customerid) < 2 ** 63) AS customers,
       NULL::DOUBLE AS control_total
FROM invoice_lines
UNION ALL
SELECT 'silver_clean', count(*), count(DISTINCT customer_id), coalesce(sum(amount), 0)::DOUBLE FROM {clean_lines}
UNION ALL
SELECT table_name, row_count,
       if(table_name = 'dim_products', NULL, (SELECT count(*) FROM {dim_customers})), control_total
FROM {gold_control_totals}
