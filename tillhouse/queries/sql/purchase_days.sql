-- The dates on which each customer purchased.
SELECT DISTINCT customer_id, invoice_day FROM {clean_lines} WHERE NOT is_cancellation AND invoice_day IS NOT NULL
