WITH monthly AS (
    SELECT invoice_month, coalesce(sum(amount), 0) AS revenue,
           count(DISTINCT invoice_no) AS total_orders, count(DISTINCT customer_id) AS active_customers
    FROM {calendar_months} LEFT JOIN {clean_lines} USING (invoice_month) GROUP BY ALL
),
compared AS (
    SELECT *, lag(if(revenue > 0, revenue, NULL), 1) OVER (ORDER BY invoice_month) AS month_before,
              lag(if(revenue > 0, revenue, NULL), 12) OVER (ORDER BY invoice_month) AS year_before
    FROM monthly
)
SELECT invoice_month, revenue::DOUBLE AS total_revenue, total_orders, active_customers,
       round(total_revenue / nullif(total_orders, 0) * 100) / 100 AS avg_order_value,
       (revenue - month_before)::DOUBLE / month_before AS month_growth,
       (revenue - year_before)::DOUBLE / year_before AS year_growth,
       sum(revenue) OVER (PARTITION BY year(invoice_month) ORDER BY invoice_month)::DOUBLE AS year_to_date_revenue
FROM compared
