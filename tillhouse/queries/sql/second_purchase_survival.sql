WITH customers AS (
    SELECT list(invoice_day ORDER BY invoice_day) AS dates FROM {purchase_days} GROUP BY customer_id
),
durations AS (
    SELECT coalesce(dates[2], (SELECT max(invoice_day) FROM {clean_lines})) - dates[1] AS duration_days,
           len(dates) > 1 AS again
    FROM customers
),
counts AS (
    SELECT duration_days, sum(count(*)) OVER (ORDER BY duration_days DESC)::BIGINT AS at_risk,
           count(*) FILTER (again) AS repeat_count, count(*) FILTER (NOT again) AS censored_count
    FROM durations GROUP BY duration_days
)
SELECT *, 1 - product(1 - repeat_count / at_risk) OVER (ORDER BY duration_days) AS repeat_probability FROM counts
