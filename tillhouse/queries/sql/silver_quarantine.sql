SELECT *,
       CASE WHEN isfinite(customerid) IS NOT TRUE THEN 'no_customer'
            WHEN abs(customerid) >= 2 ** 63 THEN 'impossible_customer'
            WHEN isfinite(unitprice) IS NOT TRUE THEN 'no_price'
            WHEN unitprice = 0 THEN 'zero_price'
            WHEN unitprice < 0 THEN 'negative_price' END AS reject_reason
FROM invoice_lines
WHERE reject_reason IS NOT NULL
