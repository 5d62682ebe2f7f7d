-- Requests of a replayed fetch of run 2024-03-31 for whales and contracts since 2024-03-24.
WITH RECURSIVE legs AS (
    SELECT CAST(timezone('UTC', block_time) AS DATE) AS date, unnest([buyer, seller]) AS address,
           unnest([amount_usd, 0]) AS bought, unnest([0, amount_usd]) AS sold
    FROM nft_trades
),
ranked AS (
    SELECT date, address, ROW_NUMBER() OVER (PARTITION BY date ORDER BY SUM(sold) DESC, address) AS s,
           ROW_NUMBER() OVER (PARTITION BY date ORDER BY SUM(bought) DESC, address) AS b
    FROM legs WHERE date >= DATE '2024-03-24' AND address NOT IN (SELECT participant FROM blacklist)
    GROUP BY date, address
),
keys AS (
    SELECT DISTINCT 'holdings' AS source, address AS key FROM ranked WHERE s <= 100 OR b <= 100
    UNION ALL
    SELECT DISTINCT 'owners', nft_contract_address FROM nft_trades WHERE CAST(timezone('UTC', block_time) AS DATE) >= DATE '2024-03-24'
),
landed AS (
    SELECT DISTINCT 'holdings' AS source, owner_address AS key, request_cursor, fetched_at, status, body FROM holding_pages
    UNION ALL
    SELECT DISTINCT 'owners', contract, request_cursor, fetched_at, status, body FROM owner_pages
),
tries AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY source, key, request_cursor ORDER BY fetched_at) AS attempt
    FROM landed WHERE CAST(timezone('UTC', fetched_at) AS DATE) = DATE '2024-03-31'
),
answers AS (
    SELECT source, key, request_cursor, COALESCE(MIN(attempt) FILTER (status = 200), 10) AS attempts,
           COALESCE(arg_min(struct_pack(s := status, b := body), attempt) FILTER (status = 200),
                    arg_max(struct_pack(s := status, b := body), attempt)) AS a
    FROM tries WHERE attempt <= 10 GROUP BY source, key, request_cursor
),
walk(source, key, page_no, request_cursor, sent) AS (
    SELECT source, key, 0, CAST(NULL AS VARCHAR), CAST([] AS VARCHAR[]) FROM keys
    UNION ALL
    SELECT source, key, page_no + 1, cursor, list_append(sent, cursor)
    FROM (
        SELECT w.*, CASE WHEN json_valid(a.a.b) AND json_type(a.a.b) = 'OBJECT' THEN
                   COALESCE(json_extract_string(a.a.b, '$.pageKey'), json_extract_string(a.a.b, '$.page_key')) END AS cursor
        FROM walk w JOIN answers a ON a.source = w.source AND a.key = w.key AND a.request_cursor IS NOT DISTINCT FROM w.request_cursor
        WHERE a.a.s = 200
    )
    WHERE cursor <> '' AND NOT list_contains(sent, cursor)
)
SELECT w.source, w.key, w.page_no, w.request_cursor, CAST(COALESCE(a.attempts, 10) AS INTEGER) AS attempts,
       COALESCE(a.a.s, 404) AS status, a.a.b AS body
FROM walk w LEFT JOIN answers a ON a.source = w.source AND a.key = w.key AND a.request_cursor IS NOT DISTINCT FROM w.request_cursor
