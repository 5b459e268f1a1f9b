SELECT strftime(cohort_month, '%Y-%m') AS cohort, month_number, count(*) AS active_users
FROM {cohort_activity} WHERE month_number < 12 GROUP BY ALL
