WITH sizes AS (
    SELECT fact_count AS silver, cust_count + prod_count + fact_count AS gold,
           (SELECT count(*) FROM {rfm_segment_report}) + (SELECT count(*) FROM {cohort_summary_report}) AS analytics
    FROM {gold_audit}
)
SELECT unnest([1, 1, 2, 2, 2])::BIGINT AS attempt,
       unnest(['silver', 'gold', 'silver', 'gold', 'analytics']) AS stage,
       unnest(['SUCCESS', 'FAILED', 'SKIPPED', 'SUCCESS', 'SUCCESS']) AS status,
       unnest([silver, NULL, silver, gold, analytics]) AS row_count
FROM sizes
