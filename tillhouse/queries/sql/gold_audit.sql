SELECT (SELECT count(*) FROM {dim_customers}) AS cust_count,
       (SELECT count(*) FROM {dim_products}) AS prod_count,
       (SELECT count(*) FROM {fact_sales}) AS fact_count
