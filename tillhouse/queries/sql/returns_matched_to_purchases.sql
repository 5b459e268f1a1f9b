WITH sold AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM {clean_lines})
SELECT back.invoice_no, back.customer_id, back.stock_code, back.invoice_timestamp, back.quantity,
       bought.invoice_no AS purchase_invoice_no, bought.invoice_timestamp AS purchase_timestamp,
       bought.quantity AS purchase_quantity, back.invoice_day - bought.invoice_day AS days_to_return
FROM (FROM sold WHERE is_cancellation) AS back LEFT JOIN (FROM sold WHERE NOT is_cancellation) AS bought
  ON bought.customer_id = back.customer_id AND bought.stock_code = back.stock_code
 AND bought.invoice_timestamp <= back.invoice_timestamp
QUALIFY 1 = row_number() OVER (
    PARTITION BY back.line ORDER BY purchase_timestamp DESC, purchase_invoice_no DESC, purchase_quantity DESC
)
