WITH members AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM {basket_members}),
pairs AS (
    SELECT one.stock_code, one.baskets, other.stock_code AS partner_code, other.baskets AS partner_baskets,
           count(*) AS shared_baskets
    FROM members AS one JOIN members AS other
      ON one.invoice_no = other.invoice_no AND one.stock_code <> other.stock_code
    GROUP BY ALL HAVING count(*) >= 5
)
SELECT stock_code,
       row_number() OVER (PARTITION BY stock_code ORDER BY shared_baskets DESC, partner_code) AS partner_rank,
       partner_code, shared_baskets, shared_baskets / baskets AS confidence,
       confidence / (partner_baskets / (SELECT count(DISTINCT invoice_no) FROM members)) AS lift
FROM pairs QUALIFY partner_rank <= 10
