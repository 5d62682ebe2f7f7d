-- Each resale against the seller's latest strictly earlier purchase of the token.
WITH s AS (SELECT * FROM nft_trades WHERE number_of_items = 1),
m AS (
    SELECT sale.nft_contract_address, sale.token_id, sale.seller, sale.block_time AS sold_time, sale.amount_usd AS sold_usd,
           p.block_time AS bought_time, p.amount_usd AS bought_usd,
           ROW_NUMBER() OVER (PARTITION BY sale.rid ORDER BY p.block_time DESC, p.amount_usd DESC) AS rn
    FROM (SELECT *, ROW_NUMBER() OVER () AS rid FROM s WHERE buyer <> seller) sale
    JOIN s p ON p.nft_contract_address = sale.nft_contract_address AND p.token_id = sale.token_id
            AND p.buyer = sale.seller AND p.block_time < sale.block_time
)
SELECT nft_contract_address, token_id, seller, timezone('UTC', bought_time) AS bought_time,
       timezone('UTC', sold_time) AS sold_time, bought_usd, sold_usd,
       CAST(sold_usd - bought_usd AS DECIMAL(29,8)) AS profit_usd,
       CAST(CAST(timezone('UTC', sold_time) AS DATE) - CAST(timezone('UTC', bought_time) AS DATE) AS INTEGER) AS held_days
FROM m WHERE rn = 1
