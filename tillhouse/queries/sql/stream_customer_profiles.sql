WITH invoice_lines AS (SELECT DISTINCT * FROM invoice_feed)
FROM {dim_customers}
