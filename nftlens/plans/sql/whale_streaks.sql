-- Longest run of consecutive whale days per wallet.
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
),
w AS (SELECT date, address FROM ranked WHERE sold_rank <= 100 OR bought_rank <= 100),
isl AS (SELECT address, date, date - CAST(ROW_NUMBER() OVER (PARTITION BY address ORDER BY date) AS INTEGER) AS grp FROM w),
runs AS (SELECT address, grp, COUNT(*) AS len, MIN(date) AS start FROM isl GROUP BY address, grp),
best AS (SELECT address, len, start, ROW_NUMBER() OVER (PARTITION BY address ORDER BY len DESC, start) AS rn FROM runs)
SELECT b.address, s.whale_days, b.len AS longest_streak, b.start AS streak_start, s.last_whale_day
FROM best b JOIN (SELECT address, COUNT(*) AS whale_days, MAX(date) AS last_whale_day FROM w GROUP BY address) s
  ON b.address = s.address
WHERE b.rn = 1
