SELECT strftime(cohort_month, '%Y-%m') AS cohort,
       count(*) FILTER (month_number = 0) AS m0_users,
       count(*) FILTER (month_number = 1) AS m1_users,
       count(*) FILTER (month_number = 2) AS m2_users,
       count(*) FILTER (month_number = 3) AS m3_users,
       printf('%.1f%%', round(m1_users * 100 / m0_users * 10) / 10) AS m1_retention_rate
FROM {cohort_activity} WHERE cohort_month IS NOT NULL
GROUP BY cohort ORDER BY cohort LIMIT 6
