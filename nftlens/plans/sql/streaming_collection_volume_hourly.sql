-- Trades, USD and items per UTC hour and collection.
SELECT date_trunc('hour', timezone('UTC', block_time)) AS hour_start, nft_contract_address,
       COUNT(*) AS trades, CAST(SUM(amount_usd) AS DECIMAL(38,8)) AS usd_volume, CAST(SUM(number_of_items) AS BIGINT) AS items
FROM nft_trades GROUP BY ALL
