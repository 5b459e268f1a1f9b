WITH corrected AS {corrected_lines},
earlier AS (
    SELECT 'customer' AS dimension, * FROM {dim_customers}
    UNION ALL BY NAME
    SELECT 'product' AS dimension, * FROM {dim_products}
),
later AS (
    WITH invoice_lines AS (FROM corrected)
    SELECT 'customer' AS dimension, * FROM {dim_customers}
    UNION ALL BY NAME
    SELECT 'product' AS dimension, * FROM {dim_products}
)
SELECT coalesce(later.dimension, earlier.dimension) AS dimension,
       coalesce(later.customer_id, earlier.customer_id) AS customer_id,
       coalesce(later.stock_code, earlier.stock_code) AS stock_code,
       later.* EXCLUDE (dimension, customer_id, stock_code),
       CASE WHEN earlier.dimension IS NULL THEN 'inserted'
            WHEN later.dimension IS NULL THEN 'deleted'
            WHEN earlier IS DISTINCT FROM later THEN 'changed'
            ELSE 'unchanged' END AS row_change
FROM earlier FULL JOIN later
  ON earlier.dimension = later.dimension
 AND earlier.customer_id IS NOT DISTINCT FROM later.customer_id
 AND earlier.stock_code IS NOT DISTINCT FROM later.stock_code
