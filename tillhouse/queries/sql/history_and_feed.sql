-- The raw lines of the history, and those of the feed once each.
SELECT * FROM invoice_lines
UNION ALL BY NAME
SELECT * EXCLUDE (line_id, received_at) FROM (SELECT DISTINCT * FROM invoice_feed)
