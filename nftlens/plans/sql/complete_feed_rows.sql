-- Typed rows of each batch's chosen response, incomplete rows dropped.
WITH landed AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, attempt ORDER BY fetched_at) AS copy_no FROM feed_responses)
    WHERE copy_no = 1
),
chosen AS (
    SELECT batch_id, attempt, account, body, (json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.result.rows')) = 'ARRAY') AS readable
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id ORDER BY attempt) AS rn FROM landed WHERE status = 200)
    WHERE rn = 1
),
elems AS (
    SELECT c.batch_id, c.attempt, c.account, CAST(i AS INTEGER) AS row_no,
           json_extract(json_extract(c.body, '$.result.rows'), '$[' || i || ']') AS r
    FROM chosen c, range(CAST(json_array_length(json_extract(c.body, '$.result.rows')) AS BIGINT)) AS t(i)
    WHERE c.readable
),
keyset AS (
    SELECT batch_id, list_distinct(flatten(list(json_keys(r)))) AS ks FROM elems GROUP BY batch_id
),
rows_flagged AS (
    SELECT e.*, len(list_filter(k.ks, lambda x: json_type(json_extract(e.r, '$."' || x || '"')) IS NULL
                                        OR json_type(json_extract(e.r, '$."' || x || '"')) = 'NULL')) = 0 AS complete
    FROM elems e JOIN keyset k ON e.batch_id = k.batch_id
)
SELECT batch_id, attempt, row_no,
       strptime(replace(json_extract_string(r, '$.block_time'), ' UTC', ''), '%Y-%m-%d %H:%M:%S.%g') AS block_time,
       CAST(json_extract_string(r, '$.number_of_items') AS BIGINT) AS number_of_items,
       CAST(json_extract_string(r, '$.amount_original') AS DECIMAL(38,18)) AS amount_original,
       CAST(json_extract_string(r, '$.amount_usd') AS DECIMAL(28,8)) AS amount_usd,
       json_extract_string(r, '$.token_id') AS token_id, json_extract_string(r, '$.buyer') AS buyer,
       json_extract_string(r, '$.market') AS market, json_extract_string(r, '$.trade_category') AS trade_category,
       json_extract_string(r, '$.trade_type') AS trade_type, json_extract_string(r, '$.seller') AS seller,
       json_extract_string(r, '$.blockchain') AS blockchain, json_extract_string(r, '$.currency_symbol') AS currency_symbol,
       json_extract_string(r, '$.nft_contract_address') AS nft_contract_address
FROM rows_flagged WHERE complete
