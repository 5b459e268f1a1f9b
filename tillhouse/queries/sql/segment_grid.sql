-- The segment of every pair of recency and frequency scores.
SELECT r_score, unnest(f_scores) AS f_score, customer_segment
FROM (
    SELECT unnest(r_scores) AS r_score, f_scores, customer_segment
    FROM (VALUES ([1, 2], [1, 2], 'Lost Customers'),
                 ([1, 2], [3, 4, 5], 'At Risk'),
                 ([3, 4, 5], [1, 2], 'Standard Buyers'),
                 ([3], [3, 4, 5], 'Loyal Customers'),
                 ([4, 5], [3], 'Loyal Customers'),
                 ([4, 5], [4, 5], 'Champions')) AS grid(r_scores, f_scores, customer_segment)
)
