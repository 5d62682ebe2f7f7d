-- Per month and collection: all volume and volume on wash pairs.
WITH g AS (
    SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month, nft_contract_address, token_id,
           LEAST(buyer, seller) AS p1, GREATEST(buyer, seller) AS p2,
           COUNT(*) AS n, SUM(amount_usd) AS usd
    FROM nft_trades GROUP BY ALL
)
SELECT month, nft_contract_address, CAST(SUM(n) AS BIGINT) AS trades, CAST(SUM(usd) AS DECIMAL(38,8)) AS usd_volume,
       CAST(SUM(CASE WHEN n >= 2 THEN n ELSE 0 END) AS BIGINT) AS wash_trades,
       CAST(COALESCE(SUM(CASE WHEN n >= 2 THEN usd END), 0) AS DECIMAL(38,8)) AS wash_usd,
       CASE WHEN SUM(usd) <> 0 THEN CAST(COALESCE(SUM(CASE WHEN n >= 2 THEN usd END), 0) AS DOUBLE) / CAST(SUM(usd) AS DOUBLE) END AS wash_share
FROM g GROUP BY month, nft_contract_address
