WITH RECURSIVE listings AS (
    SELECT DISTINCT stock_code, nullif(product_description, '') AS description
    FROM {silver_clean} WHERE stock_code IS NOT NULL
),
reach AS (
    SELECT stock_code, stock_code AS reached FROM listings
    UNION
    SELECT reach.stock_code, other.stock_code
    FROM reach JOIN listings AS one ON one.stock_code = reached JOIN listings AS other USING (description)
)
SELECT *, count(*) OVER (PARTITION BY group_code) AS group_size
FROM (SELECT stock_code, min(reached) AS group_code FROM reach GROUP BY ALL)
