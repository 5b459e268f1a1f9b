WITH RECURSIVE members AS {basket_members},
size AS (SELECT count(DISTINCT invoice_no) AS baskets, greatest(10, baskets * 0.005) AS needed FROM members),
held AS (
    SELECT invoice_no, [stock_code] AS stock_codes FROM members
    QUALIFY count(*) OVER (PARTITION BY stock_code) >= (SELECT needed FROM size)
    UNION ALL
    SELECT invoice_no, list_append(stock_codes, stock_code)
    FROM held JOIN members USING (invoice_no) WHERE stock_code > stock_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY stock_codes, stock_code) >= (SELECT needed FROM size)
)
SELECT stock_codes, len(stock_codes) AS set_size, count(*) AS basket_count,
       count(*) / (SELECT baskets FROM size) AS support
FROM held WHERE len(stock_codes) > 1 GROUP BY stock_codes
