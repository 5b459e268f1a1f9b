WITH ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank,
           sum(revenue) OVER best_first AS so_far, sum(revenue) OVER () AS whole
    FROM (SELECT stock_code, sum(amount) AS revenue FROM {clean_lines} WHERE stock_code IS NOT NULL GROUP BY ALL)
    WHERE revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, stock_code)
)
SELECT stock_code, revenue::DOUBLE AS total_revenue, revenue_rank, so_far::DOUBLE / whole AS cumulative_share,
       CASE WHEN so_far - revenue < 0.80 * whole THEN 'A'
            WHEN so_far - revenue < 0.95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
