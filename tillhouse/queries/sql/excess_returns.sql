WITH balances AS (
    SELECT *, sum(if(is_cancellation, -units, units)) OVER so_far AS held
    FROM (SELECT *, coalesce(abs(quantity), 0) AS units FROM {clean_lines})
    WHERE stock_code IS NOT NULL AND invoice_day IS NOT NULL
    WINDOW so_far AS (PARTITION BY customer_id, stock_code ORDER BY invoice_day)
)
SELECT customer_id, stock_code,
       sum(if(is_cancellation, 0, units))::BIGINT AS units_bought,
       sum(if(is_cancellation, units, 0))::BIGINT AS units_returned,
       -min(held)::BIGINT AS excess_units,
       min(invoice_day) FILTER (held < 0) AS first_excess_day
FROM balances
GROUP BY ALL
HAVING min(held) < 0
