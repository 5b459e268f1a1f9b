SELECT *, round(active_users * 100 / first(active_users) OVER since_start * 10) / 10 AS retention_rate
FROM (
    SELECT country, strftime(cohort_month, '%Y-%m') AS cohort, month_number, count(*) AS active_users
    FROM {cohort_activity} JOIN {dim_customers} USING (customer_id) WHERE month_number < 12 GROUP BY ALL
)
WINDOW since_start AS (PARTITION BY country, cohort ORDER BY month_number)
