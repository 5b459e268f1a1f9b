SELECT *, days_since_last / median_gap_days AS overdue_ratio
FROM (
    SELECT customer_id, count(*) AS purchase_days,
           avg(gap) AS mean_gap_days, median(gap) AS median_gap_days, max(gap) AS max_gap_days,
           (SELECT max(invoice_day) FROM {clean_lines}) - max(invoice_day) AS days_since_last
    FROM (SELECT *, invoice_day - lag(invoice_day) OVER (PARTITION BY customer_id ORDER BY invoice_day) AS gap
          FROM {purchase_days})
    GROUP BY customer_id HAVING count(*) > 1
)
