-- Per loaded batch: rows, distinct rows and copy counts.
WITH c AS (
    SELECT block_time, number_of_items, amount_original, amount_usd, token_id, buyer, market, trade_category,
           trade_type, seller, blockchain, currency_symbol, nft_contract_address, batch_id, COUNT(*) AS c
    FROM nft_trades GROUP BY ALL
)
SELECT batch_id, CAST(SUM(c) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, MAX(c) AS max_copies, MIN(c) AS min_copies,
       bool_and(c % 2 = 0) AS loaded_twice
FROM c GROUP BY batch_id
