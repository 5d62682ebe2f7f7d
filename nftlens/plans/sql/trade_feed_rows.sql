-- One row per element of result.rows of every readable 200 response.
WITH landed AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, attempt ORDER BY fetched_at) AS copy_no FROM feed_responses)
    WHERE copy_no = 1
),
ok AS (SELECT batch_id, attempt, json_extract(body, '$.result.rows') AS rs FROM landed WHERE status = 200 AND (json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.result.rows')) = 'ARRAY')),
e AS (SELECT batch_id, attempt, CAST(i AS INTEGER) AS row_no, json_extract(rs, '$[' || i || ']') AS r
      FROM ok, range(CAST(json_array_length(rs) AS BIGINT)) AS t(i))
SELECT batch_id, attempt, row_no,
       json_extract_string(r, '$.block_time') AS block_time,
       json_extract_string(r, '$.block_number') AS block_number,
       json_extract_string(r, '$.number_of_items') AS number_of_items,
       json_extract_string(r, '$.amount_original') AS amount_original,
       json_extract_string(r, '$.amount_usd') AS amount_usd,
       json_extract_string(r, '$.token_id') AS token_id,
       json_extract_string(r, '$.buyer') AS buyer,
       json_extract_string(r, '$.market') AS market,
       json_extract_string(r, '$.trade_category') AS trade_category,
       json_extract_string(r, '$.trade_type') AS trade_type,
       json_extract_string(r, '$.seller') AS seller,
       json_extract_string(r, '$.blockchain') AS blockchain,
       json_extract_string(r, '$.currency_symbol') AS currency_symbol,
       json_extract_string(r, '$.nft_contract_address') AS nft_contract_address,
       json_extract_string(r, '$.tx_hash') AS tx_hash,
       json_extract_string(r, '$.platform_fee_amount_usd') AS platform_fee_amount_usd
FROM e
