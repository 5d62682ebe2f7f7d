-- Rows and USD by delivery day and lateness in days.
SELECT CAST(split_part(batch_id, '/', 1) AS DATE) AS delivery_day,
       CAST(CAST(split_part(batch_id, '/', 1) AS DATE) - CAST(timezone('UTC', block_time) AS DATE) AS INTEGER) AS lag_days,
       COUNT(*) AS rows, CAST(SUM(amount_usd) AS DECIMAL(38,8)) AS usd_volume
FROM nft_trades GROUP BY ALL
