-- Whale rows that differ after the feed was loaded and its wash traders were blacklisted.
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
),
trades AS (
    SELECT TRUE AS fresh, timezone('UTC', block_time) AS block_time, number_of_items, amount_original, amount_usd, token_id, buyer, market,
       trade_category, trade_type, seller, blockchain, currency_symbol, nft_contract_address, batch_id
FROM nft_trades WHERE batch_id NOT IN (SELECT batch_id FROM chosen WHERE readable)
    UNION ALL
    SELECT TRUE, strptime(replace(json_extract_string(r, '$.block_time'), ' UTC', ''), '%Y-%m-%d %H:%M:%S.%g') AS block_time,
       CAST(json_extract_string(r, '$.number_of_items') AS BIGINT) AS number_of_items,
       CAST(json_extract_string(r, '$.amount_original') AS DECIMAL(38,18)) AS amount_original,
       CAST(json_extract_string(r, '$.amount_usd') AS DECIMAL(28,8)) AS amount_usd,
       json_extract_string(r, '$.token_id') AS token_id, json_extract_string(r, '$.buyer') AS buyer,
       json_extract_string(r, '$.market') AS market, json_extract_string(r, '$.trade_category') AS trade_category,
       json_extract_string(r, '$.trade_type') AS trade_type, json_extract_string(r, '$.seller') AS seller,
       json_extract_string(r, '$.blockchain') AS blockchain, json_extract_string(r, '$.currency_symbol') AS currency_symbol,
       json_extract_string(r, '$.nft_contract_address') AS nft_contract_address, batch_id
FROM rows_flagged WHERE complete
    UNION ALL
    SELECT FALSE, timezone('UTC', block_time), * EXCLUDE (block_time) FROM nft_trades
),
t AS (SELECT *, date_trunc('month', block_time) AS month FROM trades WHERE fresh),
pairs AS (
    SELECT LEAST(buyer, seller) AS participant1, GREATEST(buyer, seller) AS participant2
    FROM t WHERE month IN (SELECT block_time FROM t)
    GROUP BY month, nft_contract_address, token_id, participant1, participant2 HAVING COUNT(*) > 1
),
listed AS (
    SELECT FALSE AS fresh, participant FROM blacklist
    UNION ALL SELECT TRUE, participant FROM blacklist
    UNION ALL SELECT TRUE, unnest([participant1, participant2]) FROM pairs
),
flow AS (
    SELECT fresh, date, address, CAST(SUM(b) AS DECIMAL(38,8)) AS bought, CAST(SUM(s) AS DECIMAL(38,8)) AS sold
    FROM (SELECT fresh, CAST(block_time AS DATE) AS date, unnest([buyer, seller]) AS address,
                 unnest([amount_usd, 0]) AS b, unnest([0, amount_usd]) AS s FROM trades)
    GROUP BY ALL
),
whales AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fresh, date ORDER BY bought DESC, address) AS bought_rank,
           ROW_NUMBER() OVER (PARTITION BY fresh, date ORDER BY sold DESC, address) AS sold_rank
    FROM flow WHERE (fresh, address) NOT IN (SELECT (fresh, participant) FROM listed)
    QUALIFY bought_rank <= 100 OR sold_rank <= 100
)
SELECT date, address, CASE WHEN o.address IS NULL THEN 'added' WHEN n.address IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.bought AS old_bought, o.sold AS old_sold, o.bought_rank AS old_bought_rank, o.sold_rank AS old_sold_rank,
       n.bought AS new_bought, n.sold AS new_sold, n.bought_rank AS new_bought_rank, n.sold_rank AS new_sold_rank
FROM (SELECT * FROM whales WHERE NOT fresh) o FULL JOIN (SELECT * FROM whales WHERE fresh) n USING (date, address)
WHERE (o.bought, o.sold, o.bought_rank, o.sold_rank) IS DISTINCT FROM (n.bought, n.sold, n.bought_rank, n.sold_rank)
