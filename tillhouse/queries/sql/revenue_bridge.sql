WITH sold AS (
    SELECT invoice_month, stock_code, sum(quantity) AS units, (sum(amount) * 100)::BIGINT AS cents
    FROM {clean_lines}
    WHERE NOT is_cancellation AND quantity > 0 AND stock_code IS NOT NULL AND invoice_month IS NOT NULL GROUP BY ALL
),
earlier AS (
    SELECT (invoice_month + INTERVAL 1 YEAR)::DATE AS invoice_month, stock_code, units AS old_units, cents AS old_cents
    FROM sold
),
compared AS (
    SELECT *, round((units - old_units) * (old_cents / old_units)) AS volume
    FROM sold FULL JOIN earlier USING (invoice_month, stock_code)
)
SELECT invoice_month, sum(old_cents) / 100 AS earlier_revenue,
       coalesce(sum(volume), 0) / 100 AS volume_effect,
       coalesce(sum(cents - old_cents - volume), 0) / 100 AS price_effect,
       coalesce(sum(cents) FILTER (old_cents IS NULL), 0) / 100 AS new_products,
       coalesce(-sum(old_cents) FILTER (cents IS NULL), 0) / 100 AS dropped_products,
       sum(cents) / 100 AS gross_revenue
FROM compared GROUP BY invoice_month HAVING count(cents) > 0 AND count(old_cents) > 0
