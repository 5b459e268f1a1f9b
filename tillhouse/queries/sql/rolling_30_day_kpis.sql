WITH sold AS (
    SELECT invoice_day AS sold_on, invoice_no, customer_id, sum(amount) AS amount FROM {clean_lines} GROUP BY ALL
),
calendar AS (SELECT unnest(generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY))::DATE AS invoice_day FROM sold)
SELECT invoice_day,
       coalesce(sum(amount) FILTER (sold_on = invoice_day), 0)::DOUBLE AS day_revenue,
       coalesce(sum(amount), 0)::DOUBLE AS revenue_30d,
       count(DISTINCT invoice_no) AS orders_30d, count(DISTINCT customer_id) AS customers_30d
FROM calendar LEFT JOIN sold ON sold_on BETWEEN invoice_day - 29 AND invoice_day
GROUP BY ALL
