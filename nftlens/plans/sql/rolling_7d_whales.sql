-- Top 100 buyers and sellers over the seven days ending on each date.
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
bounds AS (SELECT MIN(date) AS lo, MAX(date) AS hi FROM flow),
ends AS (SELECT CAST(e AS DATE) AS end_date FROM bounds, range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY) AS r(e)),
win AS (
    SELECT ends.end_date, f.address,
           CAST(SUM(f.total_bought_amount) AS DECIMAL(38,8)) AS total_bought_amount,
           CAST(SUM(f.total_sold_amount) AS DECIMAL(38,8)) AS total_sold_amount
    FROM ends JOIN flow f ON f.date BETWEEN ends.end_date - 6 AND ends.end_date
    GROUP BY ends.end_date, f.address
),
kept AS (SELECT * FROM win WHERE address NOT IN (SELECT participant FROM blacklist)),
ranked AS (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY end_date ORDER BY total_sold_amount DESC, address) AS sold_rank,
           ROW_NUMBER() OVER (PARTITION BY end_date ORDER BY total_bought_amount DESC, address) AS bought_rank
    FROM kept
)
SELECT end_date, address, total_bought_amount, total_sold_amount, sold_rank, bought_rank
FROM ranked WHERE sold_rank <= 100 OR bought_rank <= 100
