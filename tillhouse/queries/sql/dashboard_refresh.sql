SELECT 'kpis' AS panel, 'all' AS item,
       unnest(['total_revenue', 'total_orders', 'active_customers', 'avg_order_value']) AS measure,
       unnest([total_revenue, total_orders, active_customers, avg_order_value]) AS figure
FROM {sales_kpis}
UNION ALL
SELECT 'segments', customer_segment,
       unnest(['total_customers', 'avg_spend', 'total_revenue']), unnest([total_customers, avg_spend, total_revenue])
FROM {segment_revenue}
UNION ALL
SELECT 'retention', cohort, 'M+' || month_number, retention_rate FROM {cohort_retention}
UNION ALL
SELECT 'products', product_name, unnest(['units_sold', 'total_revenue']), unnest([units_sold, total_revenue])
FROM {top_products}
