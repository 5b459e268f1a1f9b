SELECT stock_code, product_name,
       coalesce(sum(quantity) FILTER (NOT is_cancellation), 0)::BIGINT AS units_bought,
       coalesce(sum(abs(quantity)) FILTER (is_cancellation), 0)::BIGINT AS units_returned,
       coalesce(sum(amount) FILTER (NOT is_cancellation), 0)::DOUBLE AS gross_revenue,
       coalesce(sum(abs(amount)) FILTER (is_cancellation), 0)::DOUBLE AS returned_value,
       count(DISTINCT customer_id) FILTER (is_cancellation) AS returning_customers,
       units_returned / nullif(units_bought, 0) AS return_rate
FROM {named_lines} GROUP BY stock_code, product_name
