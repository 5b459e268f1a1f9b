WITH corrected AS {corrected_lines}
SELECT 1::BIGINT AS export_no, * FROM {gold_control_totals}
UNION ALL
SELECT 2, * FROM (WITH invoice_lines AS (FROM corrected) FROM {gold_control_totals})
