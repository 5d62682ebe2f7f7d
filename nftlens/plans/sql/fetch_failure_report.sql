-- Fetches that did not end cleanly.
WITH h AS (
    WITH req AS (
    SELECT run_date, key, request_cursor, status, body FROM (
        SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS run_date, owner_address AS key, request_cursor, status, body,
               ROW_NUMBER() OVER (PARTITION BY CAST(timezone('UTC', fetched_at) AS DATE), owner_address, request_cursor
                                  ORDER BY fetched_at DESC) AS rn
        FROM holding_pages )
    WHERE rn = 1
),
meta AS (
    SELECT run_date, key, request_cursor, status, body,
           status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AS readable,
           CASE WHEN status = 200 AND json_valid(body) THEN
                COALESCE(json_extract_string(body, '$.pageKey'), json_extract_string(body, '$.page_key')) END AS next_cursor,
           CASE WHEN status = 200 AND json_valid(body) AND json_type(json_extract(body, '$.collections')) = 'ARRAY'
                THEN CAST(json_array_length(json_extract(body, '$.collections')) AS INTEGER) ELSE 0 END AS items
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
)
    SELECT 'holdings' AS source, f.run_date, f.key, COUNT(c.page_no) AS pages,
           arg_max(c.status, c.page_no) AS last_status, arg_max(c.stop_reason, c.page_no) AS stop_reason
    FROM (SELECT DISTINCT run_date, key FROM req) f LEFT JOIN chain c ON f.run_date = c.run_date AND f.key = c.key
    GROUP BY ALL
),
o AS (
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
)
    SELECT 'owners' AS source, f.run_date, f.key, COUNT(c.page_no) AS pages,
           arg_max(c.status, c.page_no) AS last_status, arg_max(c.stop_reason, c.page_no) AS stop_reason
    FROM (SELECT DISTINCT run_date, key FROM req) f LEFT JOIN chain c ON f.run_date = c.run_date AND f.key = c.key
    GROUP BY ALL
)
SELECT source, run_date, key, CAST(pages AS INTEGER) AS pages, last_status, COALESCE(stop_reason, 'no_first_page') AS stop_reason
FROM (SELECT * FROM h UNION ALL SELECT * FROM o)
WHERE COALESCE(stop_reason, 'no_first_page') <> 'end'
