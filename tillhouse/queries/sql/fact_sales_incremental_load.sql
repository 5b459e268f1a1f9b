SELECT invoice_month, count(*) - count(line_id) AS history_lines, count(line_id) AS added_lines,
       count(DISTINCT invoice_no) AS total_orders, coalesce(sum(amount), 0)::DOUBLE AS total_revenue
FROM (FROM {clean_lines} UNION ALL BY NAME FROM {feed_lines})
GROUP BY ALL
