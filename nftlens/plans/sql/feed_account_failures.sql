-- Per feed account: landed attempts (copies of one batch_id and attempt count once),
-- how many brought readable rows, returned 200 with an unreadable body, or failed,
-- attempts per status, the latest attempt with its status, and whether the account is
-- in the usage ledger.
WITH attempts AS (
    SELECT DISTINCT ON (batch_id, attempt) batch_id, attempt, account, status, fetched_at,
           CASE WHEN status <> 200 THEN 0
                WHEN NOT COALESCE(json_valid(body), false) THEN 1
                WHEN json_type(json_extract(body, '$.result.rows')) = 'ARRAY' THEN 0
                ELSE 1 END AS malformed
    FROM feed_responses
),
by_status AS (
    SELECT account, status, COUNT(*) AS n, SUM(malformed) AS malformed, MAX(fetched_at) AS last_at
    FROM attempts
    GROUP BY account, status
),
latest AS (
    SELECT account, last_at, status,
           ROW_NUMBER() OVER (PARTITION BY account ORDER BY last_at DESC, status DESC) AS rn
    FROM by_status
),
per AS (
    SELECT account,
           CAST(SUM(n) AS BIGINT) AS attempts,
           CAST(SUM(CASE WHEN status = 200 THEN n - malformed ELSE 0 END) AS BIGINT) AS succeeded,
           CAST(SUM(malformed) AS BIGINT) AS malformed,
           CAST(SUM(CASE WHEN status <> 200 THEN n ELSE 0 END) AS BIGINT) AS failed,
           MAP(LIST(status ORDER BY status), LIST(n ORDER BY status)) AS by_status
    FROM by_status
    GROUP BY account
)
SELECT p.account, p.attempts, p.succeeded, p.malformed, p.failed,
       CAST(p.malformed + p.failed AS DOUBLE) / p.attempts AS failure_share,
       p.by_status,
       l.last_at AS last_attempt_at,
       l.status AS last_status,
       EXISTS (SELECT 1 FROM api_accounts a WHERE a.address = p.account) AS in_ledger
FROM per p JOIN latest l ON l.account = p.account AND l.rn = 1
