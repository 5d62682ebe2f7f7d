-- Single-item trades above 10x or below 1/10 of the collection's daily median.
WITH s AS (SELECT *, CAST(timezone('UTC', block_time) AS DATE) AS d FROM nft_trades WHERE number_of_items = 1),
o AS (
    SELECT d, nft_contract_address, amount_usd,
           ROW_NUMBER() OVER (PARTITION BY d, nft_contract_address ORDER BY amount_usd) AS pos,
           COUNT(*) OVER (PARTITION BY d, nft_contract_address) AS n
    FROM s
),
med AS (SELECT d, nft_contract_address, amount_usd AS m FROM o WHERE pos = CEIL(n / 2.0) AND n >= 5 AND amount_usd <> 0)
SELECT timezone('UTC', s.block_time) AS block_time, s.nft_contract_address, s.token_id, s.buyer, s.seller, s.amount_usd,
       med.m AS day_median, CAST(s.amount_usd AS DOUBLE) / CAST(med.m AS DOUBLE) AS ratio
FROM s JOIN med ON s.d = med.d AND s.nft_contract_address = med.nft_contract_address
WHERE s.amount_usd > 10 * med.m OR s.amount_usd < med.m / 10
