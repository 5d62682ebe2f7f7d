-- Blacklist after merging the wallets of 2024-02's wash pairs.
WITH t AS (SELECT *, timezone('UTC', block_time) AS moment, date_trunc('month', moment) AS month FROM nft_trades),
-- Wallet pairs with several trades of a token in one month that has a trade at its very first instant.
pairs AS (
    SELECT CAST(month AS DATE) AS start_date, last_day(month) AS end_date, nft_contract_address, token_id,
           LEAST(buyer, seller) AS participant1, GREATEST(buyer, seller) AS participant2, COUNT(*) AS trade_count
    FROM t WHERE month IN (SELECT moment FROM t)
    GROUP BY ALL HAVING COUNT(*) > 1
),
p AS (
    SELECT participant1 AS participant FROM pairs WHERE start_date = DATE '2024-02-01'
    UNION SELECT participant2 FROM pairs WHERE start_date = DATE '2024-02-01'
)
SELECT participant, written_date FROM blacklist
UNION ALL
SELECT participant, DATE '2024-02-01' FROM p WHERE participant NOT IN (SELECT participant FROM blacklist)
