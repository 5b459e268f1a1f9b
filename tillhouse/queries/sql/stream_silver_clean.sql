SELECT * EXCLUDE (received_at, amount, invoice_day, invoice_month) FROM {feed_lines}
