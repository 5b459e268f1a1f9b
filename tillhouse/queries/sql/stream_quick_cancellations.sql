WITH fed AS {feed_lines}
SELECT bought.line_id AS purchase_line_id, back.line_id AS cancellation_line_id, customer_id, stock_code,
       bought.invoice_timestamp AS purchased_at, back.invoice_timestamp AS cancelled_at,
       bought.total_amount AS purchase_amount, back.total_amount AS cancellation_amount
FROM fed AS bought JOIN fed AS back USING (customer_id, stock_code)
WHERE back.is_cancellation AND NOT bought.is_cancellation
  AND cancelled_at BETWEEN purchased_at AND purchased_at + INTERVAL 60 MINUTE
