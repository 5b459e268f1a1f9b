-- The different products purchased on each invoice.
SELECT DISTINCT invoice_no, stock_code
FROM {silver_clean} WHERE NOT is_cancellation AND invoice_no IS NOT NULL AND stock_code IS NOT NULL
