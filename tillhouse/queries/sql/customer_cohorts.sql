SELECT customer_id, min(invoice_month) AS cohort_month FROM {clean_lines} GROUP BY ALL
