SELECT *, round(active_users * 100 / first(active_users) OVER since_start * 10) / 10 AS retention_rate
FROM {cohort_counts}
WINDOW since_start AS (PARTITION BY cohort ORDER BY month_number)
ORDER BY cohort, month_number
