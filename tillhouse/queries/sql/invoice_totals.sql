SELECT invoice_no, min(customer_id) AS customer_id, min(invoice_timestamp) AS invoice_timestamp,
       count(*) AS line_count, count(DISTINCT stock_code) AS product_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0)::DOUBLE AS order_value,
       bool_or(is_cancellation) AS has_cancellation
FROM {clean_lines} WHERE invoice_no IS NOT NULL GROUP BY ALL
