-- Per month of the wash-pair history: wallets first flagged that month that are not
-- in the given blacklist, how many of them trade again in a later month, and those
-- later trades (a self-trade counts once for its wallet).
WITH t AS (SELECT *, timezone('UTC', block_time) AS moment, date_trunc('month', moment) AS month FROM nft_trades),
-- Wallet pairs with several trades of a token in one month that has a trade at its very first instant.
pairs AS (
    SELECT CAST(month AS DATE) AS start_date, last_day(month) AS end_date, nft_contract_address, token_id,
           LEAST(buyer, seller) AS participant1, GREATEST(buyer, seller) AS participant2, COUNT(*) AS trade_count
    FROM t WHERE month IN (SELECT moment FROM t)
    GROUP BY ALL HAVING COUNT(*) > 1
),
parts AS (
    SELECT start_date, participant1 AS participant FROM pairs
    UNION ALL
    SELECT start_date, participant2 FROM pairs
),
flagged AS (SELECT participant, MIN(start_date) AS written_date FROM parts GROUP BY participant),
fresh AS (
    SELECT * FROM flagged f
    WHERE NOT EXISTS (SELECT 1 FROM blacklist b WHERE b.participant = f.participant)
),
legs AS (
    SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month, buyer AS participant FROM nft_trades
    UNION ALL
    SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE), seller FROM nft_trades WHERE seller <> buyer
),
later AS (
    SELECT f.participant, COUNT(*) AS k
    FROM fresh f JOIN legs l ON l.participant = f.participant AND l.month > f.written_date
    GROUP BY f.participant
)
SELECT f.written_date AS month,
       CAST(COUNT(*) AS BIGINT) AS new_wallets,
       CAST(COUNT(l.participant) AS BIGINT) AS traded_later,
       CAST(COALESCE(SUM(l.k), 0) AS BIGINT) AS later_trades
FROM fresh f LEFT JOIN later l ON l.participant = f.participant
GROUP BY f.written_date
