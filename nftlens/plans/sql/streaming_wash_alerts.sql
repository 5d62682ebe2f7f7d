-- Groups of a month, token and unordered pair with at least two trades, with the second trade's time.
WITH t AS (
    SELECT CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS month, nft_contract_address, token_id,
           LEAST(buyer, seller) AS participant1, GREATEST(buyer, seller) AS participant2, timezone('UTC', block_time) AS ts
    FROM nft_trades
),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY month, nft_contract_address, token_id, participant1, participant2 ORDER BY ts) AS pos,
             COUNT(*) OVER (PARTITION BY month, nft_contract_address, token_id, participant1, participant2) AS n FROM t)
SELECT month, nft_contract_address, token_id, participant1, participant2, ts AS alert_time, n AS trade_count
FROM o WHERE pos = 2
