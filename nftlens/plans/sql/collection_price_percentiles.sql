-- Nearest-rank monthly median and p90 of single-item USD prices per collection.
WITH s AS (
    SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month, nft_contract_address, amount_usd,
           ROW_NUMBER() OVER (PARTITION BY CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE), nft_contract_address ORDER BY amount_usd) AS pos,
           COUNT(*) OVER (PARTITION BY CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE), nft_contract_address) AS n
    FROM nft_trades WHERE number_of_items = 1
)
SELECT month, nft_contract_address, n, MIN(amount_usd) AS min_usd,
       MAX(CASE WHEN pos = CEIL(0.5 * n) THEN amount_usd END) AS p50_usd,
       MAX(CASE WHEN pos = CEIL(0.9 * n) THEN amount_usd END) AS p90_usd,
       MAX(amount_usd) AS max_usd
FROM s GROUP BY month, nft_contract_address, n
