-- Per day: collections, top collection, its share and the Herfindahl index.
WITH v AS (SELECT CAST(timezone('UTC', block_time) AS DATE) AS date, nft_contract_address AS c, SUM(amount_usd) AS v FROM nft_trades GROUP BY ALL),
tot AS (SELECT date, SUM(v) AS total, COUNT(*) AS collections FROM v GROUP BY date HAVING SUM(v) > 0),
top AS (SELECT date, c, v, ROW_NUMBER() OVER (PARTITION BY date ORDER BY v DESC, c) AS rn FROM v)
SELECT tot.date, tot.collections, top.c AS top_contract,
       CAST(top.v AS DOUBLE) / CAST(tot.total AS DOUBLE) AS top_share,
       (SELECT SUM(POWER(CAST(v.v AS DOUBLE) / CAST(tot.total AS DOUBLE), 2)) FROM v WHERE v.date = tot.date) AS hhi
FROM tot JOIN top ON tot.date = top.date AND top.rn = 1
