WITH sold AS (FROM {clean_lines} JOIN {customer_cohorts} USING (customer_id))
SELECT strftime(cohort_month, '%Y-%m') AS cohort,
       date_diff('month', cohort_month, calendar.invoice_month) AS month_number,
       count(DISTINCT customer_id) AS cohort_size,
       coalesce(sum(amount) FILTER (sold.invoice_month = calendar.invoice_month), 0)::DOUBLE AS net_revenue,
       coalesce(sum(amount), 0)::DOUBLE AS cumulative_revenue,
       cumulative_revenue / cohort_size AS value_per_customer
FROM {calendar_months} AS calendar JOIN sold ON sold.invoice_month <= calendar.invoice_month
WHERE month_number < 12
GROUP BY cohort, month_number
