-- Per token: hops, first seller, last buyer, broken links, wallets and price change.
WITH s AS (
    SELECT nft_contract_address, token_id, block_time, buyer, seller, amount_usd,
           ROW_NUMBER() OVER w AS pos, COUNT(*) OVER (PARTITION BY nft_contract_address, token_id) AS hops,
           LAG(buyer) OVER w AS prev_buyer
    FROM nft_trades WHERE number_of_items = 1
    WINDOW w AS (PARTITION BY nft_contract_address, token_id ORDER BY block_time, buyer, seller, amount_usd)
),
wal AS (
    SELECT nft_contract_address, token_id, COUNT(DISTINCT a) AS wallets FROM (
        SELECT nft_contract_address, token_id, buyer AS a FROM s UNION ALL SELECT nft_contract_address, token_id, seller FROM s)
    GROUP BY ALL
)
SELECT s.nft_contract_address, s.token_id, MAX(hops) AS hops,
       MAX(CASE WHEN pos = 1 THEN seller END) AS first_seller,
       MAX(CASE WHEN pos = hops THEN buyer END) AS last_buyer,
       COUNT(*) FILTER (WHERE prev_buyer IS NOT NULL AND prev_buyer <> seller) AS broken_links,
       MAX(wal.wallets) AS wallets,
       CAST(MAX(CASE WHEN pos = hops THEN amount_usd END) - MAX(CASE WHEN pos = 1 THEN amount_usd END) AS DECIMAL(29,8)) AS price_change_usd
FROM s JOIN wal USING (nft_contract_address, token_id)
GROUP BY s.nft_contract_address, s.token_id
