WITH corrected AS {corrected_lines},
everything AS (WITH invoice_lines AS (FROM corrected) FROM {history_and_feed})
FROM (
    WITH invoice_lines AS (FROM everything),
    scored AS {rfm_segments},
    returned AS {product_return_rates},
    numbers AS (
        FROM (SELECT 'sales_kpis' AS report, 'all' AS item, COLUMNS(*)::DOUBLE FROM {sales_kpis})
        UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (report, item))))
        UNION ALL
        FROM (SELECT 'rfm_segments' AS report, customer_id::VARCHAR AS item,
                     COLUMNS(* EXCLUDE (customer_id, country, customer_segment))::DOUBLE FROM scored)
        UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (report, item))))
        UNION ALL
        FROM (SELECT 'cohort_matrix' AS report, cohort AS item, * EXCLUDE (cohort) FROM {cohort_matrix})
        UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (report, item))))
        UNION ALL
        FROM (SELECT 'top_products' AS report, product_name AS item,
                     COLUMNS(* EXCLUDE (product_name))::DOUBLE FROM {top_products})
        UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (report, item))))
        UNION ALL
        FROM (SELECT 'product_return_rates' AS report, stock_code AS item,
                     COLUMNS(* EXCLUDE (stock_code, product_name))::DOUBLE FROM returned)
        UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(* EXCLUDE (report, item))))
    )
    SELECT report, item, measure, figure, NULL::VARCHAR AS label FROM numbers
    UNION ALL
    SELECT 'rfm_segments', customer_id::VARCHAR, unnest(['country', 'customer_segment']), NULL,
           unnest([country, customer_segment])
    FROM scored
    UNION ALL
    SELECT 'product_return_rates', stock_code, 'product_name', NULL, product_name FROM returned
)
