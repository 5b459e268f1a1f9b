WITH delivered AS (SELECT DISTINCT *, date_trunc('week', received_at)::DATE AS week_start FROM invoice_feed),
sides AS (
    SELECT *, true AS is_feed FROM delivered
    UNION ALL BY NAME
    SELECT *, false AS is_feed FROM invoice_lines, (SELECT DISTINCT week_start FROM delivered)
),
cells AS (
    SELECT week_start, is_feed,
           unnest(['stockcode', 'description', 'country', 'quantity', 'unitprice', 'customerid']) AS column_name,
           unnest([stockcode, description, country]) AS word,
           unnest([NULL, NULL, NULL, quantity, if(isfinite(unitprice), unitprice, NULL),
                   if(isfinite(customerid), customerid, NULL)]) AS number
    FROM sides
),
tallies AS (
    SELECT week_start, column_name, word, number, word IS NULL AND number IS NULL AS is_null,
           count(*) FILTER (is_feed) AS fed, count(*) FILTER (NOT is_feed) AS past
    FROM cells GROUP BY ALL
),
shares AS (
    SELECT *, fed / nullif(sum(fed) OVER cell, 0) AS fed_share, past / nullif(sum(past) OVER cell, 0) AS past_share,
           sum(fed) OVER so_far / nullif(sum(fed) OVER cell, 0)
               - sum(past) OVER so_far / nullif(sum(past) OVER cell, 0) AS gap
    FROM tallies WHERE NOT is_null
    WINDOW cell AS (PARTITION BY week_start, column_name),
           so_far AS (PARTITION BY week_start, column_name ORDER BY number)
),
distances AS (
    SELECT week_start, column_name, sum(fed_share * (past_share = 0)::INTEGER) AS unseen_share,
           if(column_name IN ('quantity', 'unitprice'), max(abs(gap)), sum(abs(fed_share - past_share)) / 2) AS distance
    FROM shares GROUP BY week_start, column_name
),
sizes AS (
    SELECT week_start, column_name, sum(fed)::BIGINT AS feed_lines,
           sum(past * is_null::INTEGER) / nullif(sum(past), 0) AS history_null_share,
           sum(fed * is_null::INTEGER) / sum(fed) AS feed_null_share
    FROM tallies GROUP BY ALL
)
FROM sizes LEFT JOIN distances USING (week_start, column_name)
