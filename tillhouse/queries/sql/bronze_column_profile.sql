WITH cells AS (
    SELECT 'invoiceno' AS column_name, invoiceno AS text FROM invoice_lines
    UNION ALL BY NAME SELECT 'stockcode' AS column_name, stockcode AS text FROM invoice_lines
    UNION ALL BY NAME SELECT 'description' AS column_name, description AS text FROM invoice_lines
    UNION ALL BY NAME SELECT 'country' AS column_name, country AS text FROM invoice_lines
    UNION ALL BY NAME SELECT 'quantity' AS column_name, quantity AS whole FROM invoice_lines
    UNION ALL BY NAME SELECT 'invoicedate' AS column_name, invoicedate AS moment FROM invoice_lines
    UNION ALL BY NAME
    SELECT 'unitprice' AS column_name, if(isfinite(unitprice), unitprice, NULL) AS number FROM invoice_lines
    UNION ALL BY NAME
    SELECT 'customerid' AS column_name, if(isfinite(customerid), customerid, NULL) AS number FROM invoice_lines
),
names AS (
    SELECT unnest(['invoiceno', 'stockcode', 'description', 'quantity',
                   'invoicedate', 'unitprice', 'customerid', 'country']) AS name
)
SELECT name AS column_name, count(cells.column_name) AS row_count,
       row_count - count(text) - count(whole) - count(moment) - count(number) AS null_count,
       count(DISTINCT text) + count(DISTINCT whole) + count(DISTINCT moment) + count(DISTINCT number) AS distinct_count,
       max(length(text)) AS max_length,
       min(coalesce(number, whole)) AS min_number, max(coalesce(number, whole)) AS max_number,
       min(moment) AS min_time, max(moment) AS max_time
FROM names LEFT JOIN cells ON cells.column_name = name GROUP BY name
