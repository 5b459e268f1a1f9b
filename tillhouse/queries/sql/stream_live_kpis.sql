WITH everything AS {history_and_feed}
FROM (WITH invoice_lines AS (FROM everything) FROM {sales_kpis})
