WITH sightings AS (
    SELECT customer_id, invoice_timestamp AS valid_from, min(country) AS country
    FROM {silver_clean} WHERE invoice_timestamp IS NOT NULL AND country IS NOT NULL GROUP BY ALL
),
moves AS (
    FROM sightings QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, row_number() OVER in_order AS version_no, country, valid_from,
       lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM moves
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from)
