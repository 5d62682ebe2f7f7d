-- Per UTC day and collection: trades, items, USD, distinct buyers and sellers.
SELECT CAST(timezone('UTC', block_time) AS DATE) AS date, nft_contract_address, COUNT(*) AS trades, CAST(SUM(number_of_items) AS BIGINT) AS items,
       CAST(SUM(amount_usd) AS DECIMAL(38,8)) AS usd_volume,
       COUNT(DISTINCT buyer) AS buyers, COUNT(DISTINCT seller) AS sellers
FROM nft_trades GROUP BY ALL
