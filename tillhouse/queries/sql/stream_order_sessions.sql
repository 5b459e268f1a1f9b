WITH fed AS (FROM {feed_lines} WHERE invoice_timestamp IS NOT NULL),
starts AS (
    SELECT customer_id, invoice_timestamp AS session_start FROM fed
    QUALIFY (invoice_timestamp - lag(invoice_timestamp) OVER (PARTITION BY customer_id ORDER BY invoice_timestamp)
             <= INTERVAL 30 MINUTE) IS NOT TRUE
)
SELECT fed.customer_id, session_start, max(invoice_timestamp) AS session_end, count(DISTINCT invoice_no) AS order_count,
       count(*) AS line_count, coalesce(sum(amount), 0)::DOUBLE AS net_revenue
FROM fed ASOF JOIN starts ON starts.customer_id = fed.customer_id AND session_start <= invoice_timestamp
GROUP BY ALL
