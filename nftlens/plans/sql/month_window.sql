-- Wash-trade window of every calendar month with trades: the whole month, if a trade stands at its very first instant.
SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month,
       MIN(timezone('UTC', block_time)) = CAST(month AS TIMESTAMP) AS has_anchor,
       IF(has_anchor, month, NULL) AS start_date, IF(has_anchor, last_day(month), NULL) AS end_date, COUNT(*) AS trades
FROM nft_trades GROUP BY month
