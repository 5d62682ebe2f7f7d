-- Credits of each 200 response whose body is a JSON object.
WITH landed AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, attempt ORDER BY fetched_at) AS copy_no FROM feed_responses)
    WHERE copy_no = 1
),
ok AS (SELECT batch_id, attempt, account, TRY_CAST(json_extract_string(body, '$.result.metadata.datapoint_count') AS BIGINT) AS datapoint_count FROM landed
       WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT')
SELECT batch_id, attempt, account, datapoint_count, CAST((CASE WHEN datapoint_count IS NULL THEN 0 ELSE (datapoint_count // 1000) + CASE WHEN datapoint_count % 1000 > 500 OR (datapoint_count % 1000 = 500 AND (datapoint_count // 1000) % 2 = 1) THEN 1 ELSE 0 END END) AS BIGINT) AS credits FROM ok
