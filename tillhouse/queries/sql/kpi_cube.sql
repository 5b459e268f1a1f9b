SELECT ['country_month', 'country', 'month', 'total'][grouping(country, invoice_month) + 1] AS grain,
       country, invoice_month,
       coalesce(sum(amount), 0)::DOUBLE AS total_revenue,
       count(DISTINCT invoice_no) AS total_orders,
       count(DISTINCT customer_id) AS active_customers,
       round(total_revenue / nullif(total_orders, 0) * 100) / 100 AS avg_order_value
FROM {clean_lines}
GROUP BY CUBE (country, invoice_month) HAVING count(*) > 0
