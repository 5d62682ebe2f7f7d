-- Five largest counterparties of each daily whale.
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
p AS (
    SELECT CAST(timezone('UTC', block_time) AS DATE) AS date, buyer AS whale, seller AS counterparty, amount_usd FROM t WHERE buyer <> seller
    UNION ALL
    SELECT CAST(timezone('UTC', block_time) AS DATE), seller, buyer, amount_usd FROM t WHERE buyer <> seller
),
agg AS (
    SELECT p.date, p.whale, p.counterparty, CAST(SUM(amount_usd) AS DECIMAL(38,8)) AS usd, COUNT(*) AS trades
    FROM p JOIN w ON p.date = w.date AND p.whale = w.address
    GROUP BY p.date, p.whale, p.counterparty
),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY date, whale ORDER BY usd DESC, counterparty) AS cp_rank FROM agg)
SELECT date, whale, counterparty, usd, trades, cp_rank FROM r WHERE cp_rank <= 5
