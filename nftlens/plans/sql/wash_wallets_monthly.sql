-- Per month, every wallet in a wash pair with its pairs and trades.
WITH t AS (SELECT *, timezone('UTC', block_time) AS moment, date_trunc('month', moment) AS month FROM nft_trades),
-- Wallet pairs with several trades of a token in one month that has a trade at its very first instant.
pairs AS (
    SELECT CAST(month AS DATE) AS start_date, last_day(month) AS end_date, nft_contract_address, token_id,
           LEAST(buyer, seller) AS participant1, GREATEST(buyer, seller) AS participant2, COUNT(*) AS trade_count
    FROM t WHERE month IN (SELECT moment FROM t)
    GROUP BY ALL HAVING COUNT(*) > 1
),
pw AS (
    SELECT start_date, participant1 AS wallet, trade_count FROM pairs
    UNION ALL
    SELECT start_date, participant2, trade_count FROM pairs WHERE participant2 <> participant1
)
SELECT start_date, wallet, COUNT(*) AS pairs, CAST(SUM(trade_count) AS BIGINT) AS trades FROM pw GROUP BY ALL
