SELECT stock_code, count(*) AS line_count,
       regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
       regr_intercept(ln(quantity), ln(unit_price)) AS intercept,
       if(count(DISTINCT quantity) > 1, regr_r2(ln(quantity), ln(unit_price)), NULL) AS r_squared
FROM {silver_clean} WHERE NOT is_cancellation AND stock_code IS NOT NULL AND quantity > 0
GROUP BY stock_code HAVING count(*) >= 20 AND count(DISTINCT unit_price) > 1
