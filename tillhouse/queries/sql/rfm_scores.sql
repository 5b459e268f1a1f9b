SELECT *,
       ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, customer_id) AS r_score,
       ntile(5) OVER (ORDER BY frequency, customer_id) AS f_score,
       ntile(5) OVER (ORDER BY monetary, customer_id) AS m_score
FROM {rfm_metrics}
