WITH records AS (
    SELECT file_name, line_no,
           regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",][^,]*|),){8}') AS has_eight_fields,
           [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS fields
    FROM invoice_csv_lines
    WHERE raw_line <> '' AND NOT regexp_matches(raw_line, '^\x{FEFF}?InvoiceNo,')
),
checked AS (
    SELECT file_name, line_no,
           if(has_eight_fields
              AND (fields[4] IS NULL
                   OR regexp_full_match(fields[4], '-?\d+') AND try_cast(fields[4] AS BIGINT) IS NOT NULL)
              AND fields[5] IS NOT DISTINCT FROM
                  strftime(try_strptime(fields[5], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
              AND regexp_full_match(fields[6], '-?(\d+\.?\d*|\.\d+)') IS NOT FALSE
              AND regexp_full_match(fields[7], '-?(\d+\.?\d*|\.\d+)') IS NOT FALSE,
              fields, NULL) AS sound
    FROM records
)
SELECT file_name, line_no, sound[1] AS invoiceno, sound[2] AS stockcode, sound[3] AS description,
       sound[4]::BIGINT AS quantity, sound[5]::TIMESTAMP AS invoicedate, sound[6]::DOUBLE AS unitprice,
       sound[7]::DOUBLE AS customerid, sound[8] AS country, sound IS NULL AS is_malformed
FROM checked
