SELECT DISTINCT customer_id, cohort_month, invoice_month AS activity_month,
       date_diff('month', cohort_month, invoice_month) AS month_number
FROM {clean_lines} JOIN {customer_cohorts} USING (customer_id)
