-- Usage ledger after charging every loaded batch.
WITH landed AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, attempt ORDER BY fetched_at) AS copy_no FROM feed_responses)
    WHERE copy_no = 1
),
chosen AS (
    SELECT batch_id, attempt, account, body, (json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.result.rows')) = 'ARRAY') AS readable
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id ORDER BY attempt) AS rn FROM landed WHERE status = 200)
    WHERE rn = 1
),
elems AS (
    SELECT c.batch_id, c.attempt, c.account, CAST(i AS INTEGER) AS row_no,
           json_extract(json_extract(c.body, '$.result.rows'), '$[' || i || ']') AS r
    FROM chosen c, range(CAST(json_array_length(json_extract(c.body, '$.result.rows')) AS BIGINT)) AS t(i)
    WHERE c.readable
),
keyset AS (
    SELECT batch_id, list_distinct(flatten(list(json_keys(r)))) AS ks FROM elems GROUP BY batch_id
),
rows_flagged AS (
    SELECT e.*, len(list_filter(k.ks, lambda x: json_type(json_extract(e.r, '$."' || x || '"')) IS NULL
                                        OR json_type(json_extract(e.r, '$."' || x || '"')) = 'NULL')) = 0 AS complete
    FROM elems e JOIN keyset k ON e.batch_id = k.batch_id
),
charge AS (
    SELECT account, SUM((CASE WHEN TRY_CAST(json_extract_string(body, '$.result.metadata.datapoint_count') AS BIGINT) IS NULL THEN 0 ELSE (TRY_CAST(json_extract_string(body, '$.result.metadata.datapoint_count') AS BIGINT) // 1000) + CASE WHEN TRY_CAST(json_extract_string(body, '$.result.metadata.datapoint_count') AS BIGINT) % 1000 > 500 OR (TRY_CAST(json_extract_string(body, '$.result.metadata.datapoint_count') AS BIGINT) % 1000 = 500 AND (TRY_CAST(json_extract_string(body, '$.result.metadata.datapoint_count') AS BIGINT) // 1000) % 2 = 1) THEN 1 ELSE 0 END END)) AS c
    FROM chosen WHERE readable GROUP BY account
)
SELECT a.address, a.owner, CAST(a.usage + COALESCE(charge.c, 0) AS BIGINT) AS usage
FROM api_accounts a LEFT JOIN charge ON a.address = charge.account
