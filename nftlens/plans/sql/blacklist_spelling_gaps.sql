-- Trading wallets that are blacklisted only under another letter case.
WITH folded AS (
    SELECT translate(participant, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain, MIN(written_date) AS written_date
    FROM blacklist GROUP BY plain
),
legs AS (
    SELECT CAST(timezone('UTC', block_time) AS DATE) AS date, buyer AS address, 1 AS n, amount_usd AS b, 0 AS s FROM nft_trades
    UNION ALL
    SELECT CAST(timezone('UTC', block_time) AS DATE), seller, CAST(seller <> buyer AS INTEGER), 0, amount_usd FROM nft_trades
),
wallets AS (
    SELECT address, SUM(n) AS n, SUM(b) AS b, SUM(s) AS s FROM legs
    WHERE address NOT IN (SELECT participant FROM blacklist) GROUP BY address
),
whale_days AS (
    SELECT date, address FROM legs WHERE address NOT IN (SELECT participant FROM blacklist) GROUP BY date, address
    QUALIFY ROW_NUMBER() OVER (PARTITION BY date ORDER BY SUM(b) DESC, address) <= 100
         OR ROW_NUMBER() OVER (PARTITION BY date ORDER BY SUM(s) DESC, address) <= 100
)
SELECT address, written_date, CAST(n AS BIGINT) AS trades, CAST(b AS DECIMAL(38,8)) AS bought_usd, CAST(s AS DECIMAL(38,8)) AS sold_usd,
       (SELECT COUNT(*) FROM whale_days d WHERE d.address = w.address) AS whale_days
FROM wallets w JOIN folded ON plain = translate(address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
