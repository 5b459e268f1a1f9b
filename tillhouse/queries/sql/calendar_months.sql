-- Every month from the earliest clean line to the latest.
SELECT unnest(generate_series(min(invoice_month), max(invoice_month), INTERVAL 1 MONTH))::DATE AS invoice_month
FROM {clean_lines}
