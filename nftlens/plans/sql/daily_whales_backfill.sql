-- Daily whales of every trade day.
WITH t AS (SELECT * FROM nft_trades),
legs AS (
    SELECT CAST(timezone('UTC', block_time) AS DATE) AS date, buyer AS address,
           amount_usd AS b, CAST(0 AS DECIMAL(28,8)) AS s FROM t
    UNION ALL
    SELECT CAST(timezone('UTC', block_time) AS DATE), seller, CAST(0 AS DECIMAL(28,8)), amount_usd FROM t
),
flow AS (
    SELECT date, address,
           CAST(SUM(b) AS DECIMAL(38,8)) AS total_bought_amount,
           CAST(SUM(s) AS DECIMAL(38,8)) AS total_sold_amount
    FROM legs GROUP BY date, address
),
kept AS (
    SELECT * FROM flow WHERE address NOT IN (SELECT participant FROM blacklist)
),
ranked AS (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY date ORDER BY total_sold_amount DESC, address) AS sold_rank,
           ROW_NUMBER() OVER (PARTITION BY date ORDER BY total_bought_amount DESC, address) AS bought_rank
    FROM kept
)
SELECT date, address, total_bought_amount, total_sold_amount, sold_rank, bought_rank FROM ranked WHERE sold_rank <= 100 OR bought_rank <= 100
