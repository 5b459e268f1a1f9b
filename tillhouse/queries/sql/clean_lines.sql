-- Silver with the exact amount, the day and the month, which most other statements need.
SELECT *,
       total_amount::DECIMAL(18, 2) AS amount,
       invoice_timestamp::DATE AS invoice_day,
       date_trunc('month', invoice_timestamp)::DATE AS invoice_month
FROM {silver_clean}
