WITH everything AS {history_and_feed}
SELECT cohort, month_number,
       earlier.active_users AS old_active_users, later.active_users AS new_active_users,
       earlier.retention_rate AS old_retention_rate, later.retention_rate AS new_retention_rate
FROM {cohort_retention} AS earlier
FULL JOIN (WITH invoice_lines AS (FROM everything) FROM {cohort_retention}) AS later USING (cohort, month_number)
WHERE old_active_users IS DISTINCT FROM new_active_users OR old_retention_rate IS DISTINCT FROM new_retention_rate
