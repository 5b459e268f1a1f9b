SELECT scores.*, customer_segment
FROM (
    SELECT *,
           ntile(5) OVER (PARTITION BY country ORDER BY recency_days DESC NULLS LAST, customer_id) AS r_score,
           ntile(5) OVER (PARTITION BY country ORDER BY frequency, customer_id) AS f_score,
           ntile(5) OVER (PARTITION BY country ORDER BY monetary, customer_id) AS m_score
    FROM {rfm_metrics}
) AS scores JOIN {segment_grid} USING (r_score, f_score)
