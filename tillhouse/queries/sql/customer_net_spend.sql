WITH returned AS (SELECT customer_id, sum(abs(amount)) AS amount FROM {clean_lines} WHERE is_cancellation GROUP BY ALL)
SELECT customer_id, monetary AS lifetime_spend, coalesce(amount, 0)::DOUBLE AS returned_value,
       (monetary::DECIMAL(18, 2) - coalesce(amount, 0))::DOUBLE AS net_spend,
       m_score AS gross_score, ntile(5) OVER (ORDER BY net_spend, customer_id) AS net_score
FROM {rfm_scores} LEFT JOIN returned USING (customer_id)
