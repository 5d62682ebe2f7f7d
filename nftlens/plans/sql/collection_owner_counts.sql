-- Per contract and run: reached pages, listed and distinct owners, completeness.
WITH req AS (
    SELECT run_date, key, request_cursor, status, body FROM (
        SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS run_date, contract AS key, request_cursor, status, body,
               ROW_NUMBER() OVER (PARTITION BY CAST(timezone('UTC', fetched_at) AS DATE), contract, request_cursor
                                  ORDER BY fetched_at DESC) AS rn
        FROM owner_pages )
    WHERE rn = 1
),
meta AS (
    SELECT run_date, key, request_cursor, status, body,
           status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AS readable,
           CASE WHEN status = 200 AND json_valid(body) THEN
                COALESCE(json_extract_string(body, '$.pageKey'), json_extract_string(body, '$.page_key')) END AS next_cursor,
           CASE WHEN status = 200 AND json_valid(body) AND json_type(json_extract(body, '$.owners')) = 'ARRAY'
                THEN CAST(json_array_length(json_extract(body, '$.owners')) AS INTEGER) ELSE 0 END AS items
    FROM req
),
chain AS (
    WITH RECURSIVE walk(run_date, key, page_no, request_cursor, status, items, readable, next_cursor, body, seen) AS (
        SELECT run_date, key, 0, request_cursor, status, items, readable, next_cursor, body, CAST([] AS VARCHAR[])
        FROM meta WHERE request_cursor IS NULL
        UNION ALL
        SELECT m.run_date, m.key, w.page_no + 1, m.request_cursor, m.status, m.items, m.readable, m.next_cursor, m.body,
               list_append(w.seen, m.request_cursor)
        FROM walk w JOIN meta m ON m.run_date = w.run_date AND m.key = w.key AND m.request_cursor = w.next_cursor
        WHERE w.readable AND w.next_cursor IS NOT NULL AND w.next_cursor <> '' AND NOT list_contains(w.seen, w.next_cursor)
    )
    SELECT w.*,
           CASE WHEN NOT w.readable THEN 'error'
                WHEN w.next_cursor IS NULL OR w.next_cursor = '' THEN 'end'
                WHEN list_contains(w.seen, w.next_cursor) THEN 'loop'
                WHEN NOT EXISTS (SELECT 1 FROM meta m2 WHERE m2.run_date = w.run_date AND m2.key = w.key
                                 AND m2.request_cursor = w.next_cursor) THEN 'missing' END AS stop_reason
    FROM walk w
),
listed AS (
    SELECT c.run_date, c.key AS contract, json_extract_string(json_extract(c.body, '$.owners'), '$[' || i || ']') AS owner_address
    FROM chain c, range(CAST(json_array_length(json_extract(c.body, '$.owners')) AS BIGINT)) AS t(i)
    WHERE c.status = 200 AND c.readable AND json_type(json_extract(c.body, '$.owners')) = 'ARRAY'
),
pc AS (SELECT run_date, key, COUNT(*) AS pages, bool_or(stop_reason = 'end') AS complete FROM chain GROUP BY ALL),
lc AS (SELECT run_date, contract AS key, COUNT(owner_address) AS listed, COUNT(DISTINCT owner_address) AS owners FROM listed GROUP BY ALL)
SELECT f.run_date, f.key AS contract, CAST(COALESCE(pc.pages, 0) AS INTEGER) AS pages, COALESCE(lc.listed, 0) AS listed,
       COALESCE(lc.owners, 0) AS owners, COALESCE(pc.complete, false) AS complete
FROM (SELECT DISTINCT run_date, key FROM req) f
LEFT JOIN pc ON pc.run_date = f.run_date AND pc.key = f.key
LEFT JOIN lc ON lc.run_date = f.run_date AND lc.key = f.key
