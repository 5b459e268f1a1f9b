WITH inactive AS (
    SELECT round_even(customerid, 0) AS customer
    FROM invoice_lines WHERE abs(customerid) < 2 ** 63
    GROUP BY customer
    HAVING max(invoicedate)::DATE < (SELECT max(invoice_day) - 365 FROM {clean_lines})
),
blanked AS (
    SELECT * REPLACE (if(round_even(customerid, 0) IN (FROM inactive), NULL, customerid) AS customerid)
    FROM invoice_lines
)
SELECT table_name, earlier.row_count AS rows_before, later.row_count AS rows_after,
       earlier.customers - later.customers AS customers_erased, later.control_total
FROM {layer_sizes} AS earlier
JOIN (WITH invoice_lines AS (FROM blanked) FROM {layer_sizes}) AS later USING (table_name)
