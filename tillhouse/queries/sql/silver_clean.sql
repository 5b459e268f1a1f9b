SELECT invoiceno AS invoice_no,
       stockcode AS stock_code,
       regexp_replace(upper(replace(description, 'ß', 'SS')), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS product_description,
       quantity,
       invoicedate AS invoice_timestamp,
       unitprice AS unit_price,
       round(quantity * unitprice * 100) / 100 + 0 AS total_amount,
       round_even(customerid, 0)::BIGINT AS customer_id,
       regexp_replace(country, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS country,
       coalesce(starts_with(invoiceno, 'C') OR quantity < 0, false) AS is_cancellation
FROM invoice_lines
WHERE abs(customerid) < 2 ** 63 AND isfinite(unitprice) AND unitprice > 0
