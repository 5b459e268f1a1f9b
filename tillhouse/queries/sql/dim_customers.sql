WITH sold AS {clean_lines},
usual AS (
    SELECT DISTINCT ON (customer_id) customer_id, country
    FROM sold WHERE country IS NOT NULL
    GROUP BY customer_id, country ORDER BY count(*) DESC, country
)
SELECT customer_id, usual.country,
       min(invoice_timestamp) AS first_order_timestamp,
       max(invoice_timestamp) AS last_order_timestamp,
       count(DISTINCT invoice_no) AS total_orders,
       sum(if(is_cancellation, 0, amount))::DOUBLE AS lifetime_spend
FROM sold LEFT JOIN usual USING (customer_id)
GROUP BY ALL
