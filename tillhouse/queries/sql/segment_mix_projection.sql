WITH RECURSIVE moves AS {rfm_segment_migration},
segments AS (SELECT DISTINCT customer_segment FROM {segment_grid}),
chances AS (
    SELECT from_segment, to_segment,
           sum(customer_count) / sum(sum(customer_count)) OVER (PARTITION BY from_segment) AS chance
    FROM moves WHERE from_segment IS NOT NULL GROUP BY from_segment, to_segment
    UNION ALL
    SELECT customer_segment, customer_segment, (NOT EXISTS (FROM moves WHERE from_segment = customer_segment))::DOUBLE
    FROM segments
),
mix AS (
    SELECT 0::BIGINT AS months_ahead, customer_segment, coalesce(sum(customer_count), 0)::DOUBLE AS expected_customers
    FROM segments LEFT JOIN moves
      ON to_segment = customer_segment AND snapshot_month = (SELECT max(snapshot_month) FROM moves)
    GROUP BY customer_segment
    UNION ALL
    SELECT months_ahead + 1, to_segment, sum(expected_customers * chance)
    FROM mix JOIN chances ON from_segment = customer_segment WHERE months_ahead < 12 GROUP BY ALL
)
FROM mix
