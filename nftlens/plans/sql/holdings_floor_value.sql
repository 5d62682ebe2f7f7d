-- Per wallet and run: balances times floor prices of priced non-spam items.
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
),
items AS (
    SELECT c.run_date, c.key AS owner_address, c.page_no, CAST(i AS INTEGER) AS item_no,
           json_extract(json_extract(c.body, '$.collections'), '$[' || i || ']') AS it
    FROM chain c, range(CAST(json_array_length(json_extract(c.body, '$.collections')) AS BIGINT)) AS t(i)
    WHERE c.status = 200 AND c.readable AND json_type(json_extract(c.body, '$.collections')) = 'ARRAY'
),
parsed AS (
    SELECT run_date, owner_address, page_no, item_no,
           json_extract_string(it, '$.name') AS collection_name,
           json_extract_string(it, '$.openSeaSlug') AS opensea_slug,
           json_extract_string(it, '$.contract.address') AS contract_address,
           CAST(json_extract(it, '$.openSea') AS VARCHAR) AS opensea_floor_price,
           json_extract_string(it, '$.externalUrl') AS external_url,
           json_extract_string(it, '$.twitterUsername') AS twitter_username,
           json_extract_string(it, '$.discordUrl') AS discord_url,
           CASE WHEN regexp_full_match(trim(json_extract_string(it, '$.totalBalance')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(it, '$.totalBalance')) AS DOUBLE) END AS total_balance,
           CASE WHEN regexp_full_match(trim(json_extract_string(it, '$.numDistinctTokensOwned')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(it, '$.numDistinctTokensOwned')) AS DOUBLE) END AS num_distinct_tokens_owned,
           TRY_CAST(json_extract_string(it, '$.isSpam') AS BOOLEAN) AS is_spam,
           CASE WHEN regexp_full_match(trim(json_extract_string(it, '$.openSea.floorPrice')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(json_extract_string(it, '$.openSea.floorPrice')) AS DOUBLE) END AS floor
    FROM items
),
fetched AS (SELECT DISTINCT run_date, key AS owner_address FROM chain WHERE status = 200),
per AS (
    SELECT run_date, owner_address,
           COUNT(*) FILTER (WHERE NOT COALESCE(is_spam, FALSE) AND total_balance * floor IS NOT NULL) AS valued_items,
           SUM(total_balance * floor) FILTER (WHERE NOT COALESCE(is_spam, FALSE)) AS floor_value,
           COUNT(*) FILTER (WHERE NOT COALESCE(is_spam, FALSE) AND total_balance * floor IS NULL) AS unpriced_items
    FROM parsed GROUP BY ALL
)
SELECT f.run_date, f.owner_address, COALESCE(valued_items, 0) AS valued_items, COALESCE(floor_value, 0.0) AS floor_value,
       COALESCE(unpriced_items, 0) AS unpriced_items
FROM fetched f LEFT JOIN per USING (run_date, owner_address)
