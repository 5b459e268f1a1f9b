-- Clean lines that have a stock code, with the name that the product dimension gives it.
SELECT * FROM {clean_lines} JOIN {dim_products} USING (stock_code)
