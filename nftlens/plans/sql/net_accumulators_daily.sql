-- Each day's 100 largest net buyers, blacklist removed.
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
    SELECT date, address, CAST(total_bought_amount - total_sold_amount AS DECIMAL(38,8)) AS net_usd
    FROM flow WHERE address NOT IN (SELECT participant FROM blacklist)
),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY date ORDER BY net_usd DESC, address) AS net_rank FROM kept)
SELECT date, address, net_usd, net_rank FROM r WHERE net_rank <= 100
