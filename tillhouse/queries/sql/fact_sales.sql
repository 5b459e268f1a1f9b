SELECT invoice_no, customer_id, stock_code, invoice_timestamp, quantity, unit_price, total_amount, is_cancellation
FROM {silver_clean}
