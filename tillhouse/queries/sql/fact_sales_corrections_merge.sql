WITH latest AS (
    FROM invoice_corrections
    WHERE invoiceno IS NOT NULL AND stockcode IS NOT NULL AND change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY invoiceno, stockcode ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT *, NULL::BIGINT AS correction_id
FROM {fact_sales} ANTI JOIN latest ON invoiceno = invoice_no AND stockcode = stock_code
UNION ALL
SELECT added.*, correction_id
FROM latest,
     LATERAL (
         WITH invoice_lines AS (
             SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country
         )
         FROM {fact_sales}
     ) AS added
WHERE change_kind = 'upsert'
