SELECT customer_id, country,
       max(last_order_timestamp::DATE) OVER () + 1 - last_order_timestamp::DATE AS recency_days,
       total_orders AS frequency, lifetime_spend AS monetary
FROM {dim_customers}
QUALIFY lifetime_spend > 0
