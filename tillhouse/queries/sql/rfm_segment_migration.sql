WITH metrics AS (
    SELECT calendar.invoice_month AS snapshot_month, customer_id,
           max(invoice_day) AS last_day, count(DISTINCT invoice_no) AS frequency
    FROM {calendar_months} AS calendar JOIN {clean_lines} AS sold ON sold.invoice_month <= calendar.invoice_month
    GROUP BY ALL HAVING sum(amount) FILTER (NOT is_cancellation) > 0
),
scores AS (
    SELECT *,
           ntile(5) OVER (PARTITION BY snapshot_month ORDER BY last_day, customer_id) AS r_score,
           ntile(5) OVER (PARTITION BY snapshot_month ORDER BY frequency, customer_id) AS f_score
    FROM metrics
),
segments AS (FROM scores JOIN {segment_grid} USING (r_score, f_score))
SELECT later.snapshot_month, earlier.customer_segment AS from_segment, later.customer_segment AS to_segment,
       count(*) AS customer_count
FROM segments AS later LEFT JOIN segments AS earlier
  ON earlier.customer_id = later.customer_id AND earlier.snapshot_month + INTERVAL 1 MONTH = later.snapshot_month
GROUP BY ALL
