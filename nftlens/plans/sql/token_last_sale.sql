-- Latest sale of every token and its number of sales.
WITH r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY nft_contract_address, token_id
                                 ORDER BY block_time DESC, amount_usd DESC, buyer DESC, seller DESC, currency_symbol DESC) AS rn,
           COUNT(*) OVER (PARTITION BY nft_contract_address, token_id) AS sales
    FROM nft_trades
)
SELECT nft_contract_address, token_id, timezone('UTC', block_time) AS last_time, amount_usd AS last_usd,
       currency_symbol, buyer, seller, sales
FROM r WHERE rn = 1
