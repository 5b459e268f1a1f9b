WITH activity AS {cohort_activity},
shifted AS (
    SELECT customer_id, (activity_month + INTERVAL 1 MONTH)::DATE AS activity_month, true AS was_active FROM activity
),
states AS (FROM activity FULL JOIN shifted USING (customer_id, activity_month))
SELECT invoice_month AS activity_month,
       count(month_number) AS active_customers,
       count(*) FILTER (month_number = 0) AS new_customers,
       count(month_number) FILTER (was_active) AS retained_customers,
       count(*) FILTER (month_number > 0 AND was_active IS NULL) AS reactivated_customers,
       count(was_active) FILTER (month_number IS NULL) AS lapsed_customers
FROM {calendar_months} LEFT JOIN states ON states.activity_month = invoice_month
GROUP BY invoice_month
