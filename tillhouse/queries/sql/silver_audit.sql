SELECT (SELECT count(*) FROM invoice_lines) AS raw_count,
       count(*) AS silver_count,
       (SELECT count(*) FROM invoice_lines) - count(*) AS dropped_count
FROM {silver_clean}
