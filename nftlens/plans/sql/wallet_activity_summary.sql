-- One profile row per wallet.
WITH l AS (
    SELECT buyer AS address, block_time, amount_usd, nft_contract_address, TRUE AS is_buy FROM nft_trades
    UNION ALL SELECT seller, block_time, amount_usd, nft_contract_address, FALSE FROM nft_trades
)
SELECT address, timezone('UTC', MIN(block_time)) AS first_trade, timezone('UTC', MAX(block_time)) AS last_trade,
       COUNT(*) FILTER (WHERE is_buy) AS buys, COUNT(*) FILTER (WHERE NOT is_buy) AS sells,
       CAST(COALESCE(SUM(amount_usd) FILTER (WHERE is_buy), 0) AS DECIMAL(38,8)) AS bought_usd,
       CAST(COALESCE(SUM(amount_usd) FILTER (WHERE NOT is_buy), 0) AS DECIMAL(38,8)) AS sold_usd,
       COUNT(DISTINCT nft_contract_address) AS collections,
       COUNT(DISTINCT CAST(timezone('UTC', block_time) AS DATE)) AS active_days
FROM l GROUP BY address
