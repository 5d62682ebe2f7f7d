-- Rings of three distinct wallets on one token within a month.
WITH e AS (
    SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month, nft_contract_address, token_id,
           seller AS s, buyer AS b, COUNT(*) AS n
    FROM nft_trades WHERE buyer <> seller GROUP BY ALL
)
SELECT e1.month, e1.nft_contract_address, e1.token_id, e1.s AS wallet_a, e1.b AS wallet_b, e2.b AS wallet_c,
       e1.n + e2.n + e3.n AS trades
FROM e e1
JOIN e e2 ON e1.month = e2.month AND e1.nft_contract_address = e2.nft_contract_address AND e1.token_id = e2.token_id AND e2.s = e1.b
JOIN e e3 ON e1.month = e3.month AND e1.nft_contract_address = e3.nft_contract_address AND e1.token_id = e3.token_id AND e3.s = e2.b AND e3.b = e1.s
WHERE e1.s < e1.b AND e1.s < e2.b AND e2.b <> e1.b
