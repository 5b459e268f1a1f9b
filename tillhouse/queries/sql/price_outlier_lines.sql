SELECT invoice_no, stock_code, invoice_timestamp, unit_price,
       (quantile_disc(unit_price, 0.5) OVER product - quantile_disc(-unit_price, 0.5) OVER product) / 2 AS median_price,
       unit_price / median_price AS price_ratio
FROM {silver_clean} WHERE stock_code IS NOT NULL
WINDOW product AS (PARTITION BY stock_code)
QUALIFY price_ratio > 5 OR price_ratio < 0.2
