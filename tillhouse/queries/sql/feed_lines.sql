-- The feed's clean lines, each once. The cleaning is applied to one line at a time, so as to keep its id.
SELECT delivery.line_id, delivery.received_at, cleaned.*
FROM (SELECT DISTINCT * FROM invoice_feed) AS delivery,
     LATERAL (
         WITH invoice_lines AS (
             SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country
         )
         FROM {clean_lines}
     ) AS cleaned
