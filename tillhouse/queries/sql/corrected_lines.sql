-- The raw lines of the history after the corrections that count.
WITH latest AS (
    FROM invoice_corrections
    WHERE invoiceno IS NOT NULL AND stockcode IS NOT NULL AND change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY invoiceno, stockcode ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT * FROM invoice_lines ANTI JOIN latest USING (invoiceno, stockcode)
UNION ALL BY NAME
SELECT * EXCLUDE (correction_id, issued_at, change_kind) FROM latest WHERE change_kind = 'upsert'
