-- Price and trading of a collection in the weeks before and after a whale bought it.
WITH t AS (SELECT *, CAST(timezone('UTC', block_time) AS DATE) AS day FROM nft_trades),
flow AS (
    SELECT day, address, SUM(usd) AS usd
    FROM (SELECT day, buyer AS address, amount_usd AS usd FROM t UNION ALL SELECT day, seller, 0 FROM t)
    WHERE address NOT IN (SELECT participant FROM blacklist)
    GROUP BY day, address
),
top AS (
    SELECT day, address FROM flow
    QUALIFY ROW_NUMBER() OVER (PARTITION BY day ORDER BY usd DESC, address) <= 100 AND usd > 0
),
events AS (
    SELECT t.day AS date, t.nft_contract_address, COUNT(DISTINCT buyer) AS whale_buyers, CAST(SUM(amount_usd) AS DECIMAL(38,8)) AS whale_usd
    FROM t JOIN top ON top.day = t.day AND top.address = t.buyer GROUP BY ALL
),
around AS (
    SELECT e.date, e.nft_contract_address, COUNT(*) FILTER (t.day < e.date) AS trades_before, COUNT(*) FILTER (t.day > e.date) AS trades_after,
           list_sort(list(t.amount_usd) FILTER (t.day < e.date AND number_of_items = 1)) AS before,
           list_sort(list(t.amount_usd) FILTER (t.day > e.date AND number_of_items = 1)) AS after
    FROM events e JOIN t ON t.nft_contract_address = e.nft_contract_address AND abs(date_diff('day', e.date, t.day)) BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT date, nft_contract_address, whale_buyers, whale_usd, COALESCE(trades_before, 0) AS trades_before, COALESCE(trades_after, 0) AS trades_after,
       before[(len(before) + 1) // 2] AS median_before, after[(len(after) + 1) // 2] AS median_after,
       CASE WHEN median_before <> 0 THEN CAST(median_after AS DOUBLE) / CAST(median_before AS DOUBLE) END AS price_ratio
FROM events LEFT JOIN around USING (date, nft_contract_address)
