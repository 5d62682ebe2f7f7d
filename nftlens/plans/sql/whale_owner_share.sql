-- Per contract fetched in run 2024-03-31: share of owners that were whales 2024-03-24..30.
WITH t AS (SELECT * FROM nft_trades),
legs AS (
    SELECT CAST(timezone('UTC', block_time) AS DATE) AS date, buyer AS address,
           amount_usd AS b, CAST(0 AS DECIMAL(28,8)) AS s FROM t
    UNION ALL
    SELECT CAST(timezone('UTC', block_time) AS DATE), seller, CAST(0 AS DECIMAL(28,8)), amount_usd FROM t
),
flow AS (
    SELECT date, address,
           CAST(SUM(b) AS DECIMAL(38,8)) AS total_bought_amount,
           CAST(SUM(s) AS DECIMAL(38,8)) AS total_sold_amount
    FROM legs GROUP BY date, address
),
kept AS (
    SELECT * FROM flow WHERE address NOT IN (SELECT participant FROM blacklist)
),
ranked AS (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY date ORDER BY total_sold_amount DESC, address) AS sold_rank,
           ROW_NUMBER() OVER (PARTITION BY date ORDER BY total_bought_amount DESC, address) AS bought_rank
    FROM kept
),
wh AS (SELECT DISTINCT address FROM ranked WHERE (sold_rank <= 100 OR bought_rank <= 100)
       AND date BETWEEN DATE '2024-03-24' AND DATE '2024-03-30'),
req AS (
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
own AS (SELECT DISTINCT contract, owner_address FROM listed WHERE run_date = DATE '2024-03-31' AND owner_address IS NOT NULL)
SELECT contract, COUNT(*) AS owners, COUNT(*) FILTER (WHERE owner_address IN (SELECT address FROM wh)) AS whale_owners,
       CAST(COUNT(*) FILTER (WHERE owner_address IN (SELECT address FROM wh)) AS DOUBLE) / COUNT(*) AS whale_share
FROM own GROUP BY contract
