-- Trades and USD per month, contract, token and unordered wallet pair.
SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month,
       nft_contract_address, token_id,
       LEAST(buyer, seller) AS participant1, GREATEST(buyer, seller) AS participant2,
       COUNT(*) AS trade_count, CAST(SUM(amount_usd) AS DECIMAL(38,8)) AS usd_volume
FROM nft_trades
GROUP BY ALL
