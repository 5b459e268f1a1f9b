WITH merged AS (FROM {fact_sales_corrections_merge}),
changed AS (
    SELECT invoice_timestamp, total_amount, true AS is_added FROM merged WHERE correction_id IS NOT NULL
    UNION ALL
    SELECT invoice_timestamp, total_amount, false
    FROM (FROM {fact_sales} EXCEPT ALL SELECT * EXCLUDE (correction_id) FROM merged WHERE correction_id IS NULL)
)
SELECT date_trunc('month', invoice_timestamp)::DATE AS invoice_month,
       count(*) FILTER (NOT is_added) AS removed_lines,
       count(*) FILTER (is_added) AS added_lines,
       sum(if(is_added, 0, amount))::DOUBLE AS removed_revenue,
       sum(if(is_added, amount, 0))::DOUBLE AS added_revenue,
       sum(if(is_added, amount, -amount))::DOUBLE AS revenue_change
FROM (SELECT *, coalesce(total_amount, 0)::DECIMAL(18, 2) AS amount FROM changed)
GROUP BY ALL
