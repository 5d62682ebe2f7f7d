-- Tokens sold straight back within 30 days.
WITH o AS (
    SELECT nft_contract_address, token_id, block_time, buyer, seller, amount_usd,
           LAG(buyer) OVER w AS pb, LAG(seller) OVER w AS ps, LAG(block_time) OVER w AS pt, LAG(amount_usd) OVER w AS pu
    FROM nft_trades
    WINDOW w AS (PARTITION BY nft_contract_address, token_id ORDER BY block_time, buyer, seller, amount_usd)
)
SELECT nft_contract_address, token_id, ps AS wallet_a, pb AS wallet_b,
       timezone('UTC', pt) AS first_time, timezone('UTC', block_time) AS second_time,
       pu AS first_usd, amount_usd AS second_usd,
       (epoch_us(block_time) - epoch_us(pt)) / 3600000000.0 AS gap_hours
FROM o
WHERE ps = buyer AND pb = seller AND buyer <> seller AND epoch_us(block_time) - epoch_us(pt) <= 30 * 86400000000
