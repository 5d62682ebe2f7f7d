-- Per day and collection: trades touching a blacklisted wallet.
SELECT CAST(timezone('UTC', block_time) AS DATE) AS date, nft_contract_address,
       COUNT(*) AS trades, CAST(SUM(amount_usd) AS DECIMAL(38,8)) AS usd_volume,
       COUNT(*) FILTER (WHERE buyer IN (SELECT participant FROM blacklist) OR seller IN (SELECT participant FROM blacklist)) AS exposed_trades,
       CAST(COALESCE(SUM(amount_usd) FILTER (WHERE buyer IN (SELECT participant FROM blacklist) OR seller IN (SELECT participant FROM blacklist)), 0) AS DECIMAL(38,8)) AS exposed_usd
FROM nft_trades GROUP BY ALL
