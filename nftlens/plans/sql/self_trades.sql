-- Self-trades per month and wallet.
SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month, buyer AS wallet,
       COUNT(*) AS trades, COUNT(DISTINCT (nft_contract_address, token_id)) AS tokens,
       CAST(SUM(amount_usd) AS DECIMAL(38,8)) AS usd_volume
FROM nft_trades WHERE buyer = seller GROUP BY ALL
