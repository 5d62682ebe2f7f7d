-- One load of every batch: copy counts divided by their greatest common divisor in the batch.
WITH RECURSIVE counted AS (
    SELECT *, COUNT(*) AS copies FROM nft_trades GROUP BY ALL
),
numbered AS (
    SELECT batch_id, copies, ROW_NUMBER() OVER (PARTITION BY batch_id ORDER BY copies) AS n
    FROM (SELECT DISTINCT batch_id, copies FROM counted)
),
divisor(batch_id, n, k) AS (
    SELECT batch_id, n, copies FROM numbered WHERE n = 1
    UNION ALL
    SELECT d.batch_id, c.n, gcd(d.k, c.copies) FROM divisor d JOIN numbered c ON c.batch_id = d.batch_id AND c.n = d.n + 1
),
loads AS (SELECT batch_id, MIN(k) AS k FROM divisor GROUP BY batch_id)
SELECT timezone('UTC', block_time) AS block_time, number_of_items, amount_original, amount_usd, token_id, buyer, market,
       trade_category, trade_type, seller, blockchain, currency_symbol, nft_contract_address, batch_id
FROM (SELECT c.*, unnest(range(CAST(c.copies // l.k AS BIGINT))) FROM counted c JOIN loads l USING (batch_id))
