-- Per day: active, first-time and cumulative wallets.
WITH l AS (SELECT DISTINCT CAST(timezone('UTC', block_time) AS DATE) AS date, buyer AS a FROM nft_trades UNION SELECT CAST(timezone('UTC', block_time) AS DATE), seller FROM nft_trades),
f AS (SELECT a, MIN(date) AS first_day FROM l GROUP BY a),
act AS (SELECT date, COUNT(*) AS active FROM l GROUP BY date),
nw AS (SELECT first_day AS date, COUNT(*) AS new FROM f GROUP BY first_day)
SELECT act.date, active, COALESCE(new, 0) AS new,
       CAST(SUM(COALESCE(new, 0)) OVER (ORDER BY act.date) AS BIGINT) AS cumulative
FROM act LEFT JOIN nw ON act.date = nw.date
