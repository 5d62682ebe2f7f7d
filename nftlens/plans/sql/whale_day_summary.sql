-- Per day: total USD and the whales' share of it.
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
w AS (SELECT * FROM ranked WHERE sold_rank <= 100 OR bought_rank <= 100),
d AS (SELECT CAST(timezone('UTC', block_time) AS DATE) AS date, CAST(SUM(amount_usd) AS DECIMAL(38,8)) AS day_usd FROM t GROUP BY 1),
ws AS (SELECT date, COUNT(*) AS whales, CAST(SUM(total_bought_amount) AS DECIMAL(38,8)) AS wb,
              CAST(SUM(total_sold_amount) AS DECIMAL(38,8)) AS wsold FROM w GROUP BY date)
SELECT d.date, d.day_usd, COALESCE(ws.whales, 0) AS whales,
       COALESCE(ws.wb, 0) AS whale_bought_usd, COALESCE(ws.wsold, 0) AS whale_sold_usd,
       CASE WHEN d.day_usd <> 0 THEN CAST(COALESCE(ws.wb, 0) AS DOUBLE) / CAST(d.day_usd AS DOUBLE) END AS bought_share,
       CASE WHEN d.day_usd <> 0 THEN CAST(COALESCE(ws.wsold, 0) AS DOUBLE) / CAST(d.day_usd AS DOUBLE) END AS sold_share
FROM d LEFT JOIN ws ON d.date = ws.date
