-- Per UTC day, marketplace and chain: trades, USD, bundles and distinct wallets.
WITH base AS (
    SELECT CAST(timezone('UTC', block_time) AS DATE) AS date, market, blockchain, COUNT(*) AS trades, CAST(SUM(amount_usd) AS DECIMAL(38,8)) AS usd_volume,
           COUNT(*) FILTER (WHERE trade_type = 'Bundle Trade') AS bundle_trades
    FROM nft_trades GROUP BY ALL
),
w AS (
    SELECT date, market, blockchain, COUNT(DISTINCT a) AS wallets FROM (
        SELECT CAST(timezone('UTC', block_time) AS DATE) AS date, market, blockchain, buyer AS a FROM nft_trades
        UNION ALL SELECT CAST(timezone('UTC', block_time) AS DATE), market, blockchain, seller FROM nft_trades) GROUP BY ALL
)
SELECT base.date, base.market, base.blockchain, trades, usd_volume, bundle_trades, wallets
FROM base JOIN w USING (date, market, blockchain)
