WITH raw AS (
    SELECT date_trunc('month', invoicedate)::DATE AS invoice_month,
           coalesce(try_cast(round(quantity * unitprice * 100) / 100 AS DECIMAL(18, 2)), 0) AS amount,
           (abs(customerid) < 2 ** 63 AND isfinite(unitprice) AND unitprice > 0) IS TRUE AS kept,
           (starts_with(invoiceno, 'C') OR quantity < 0) IS TRUE AS cancelled
    FROM invoice_lines
)
SELECT invoice_month, count(*) AS raw_lines, count(*) FILTER (NOT kept) AS dropped_lines,
       count(*) FILTER (kept) AS fact_lines,
       sum(amount)::DOUBLE AS raw_amount,
       sum(if(kept, 0, amount))::DOUBLE AS dropped_amount,
       sum(if(kept AND NOT cancelled, amount, 0))::DOUBLE AS gross_revenue,
       sum(if(kept AND cancelled, amount, 0))::DOUBLE AS cancelled_amount,
       sum(if(kept, amount, 0))::DOUBLE AS net_revenue
FROM raw GROUP BY ALL
