-- DuckDB: checkpoints that went back, or followed more than six silent hours.
WITH marks AS (
    SELECT
        doc ->> 'table_name' AS table_name,
        doc ->> 'schema' AS target_schema,
        logged_at,
        max(coalesce(TRY_CAST(doc ->> 'last_landing_key' AS BIGINT), 0)) AS last_landing_key
    FROM (SELECT *, TRY_CAST(record_attributes AS JSON) AS doc FROM run_events)
    WHERE record_type = 'INFO' AND run_status = 'SUCCESS' AND (doc ->> 'operation') = 'STREAMS_PROCESSOR'
    GROUP BY ALL
), pairs AS (
    SELECT
        table_name, target_schema, logged_at,
        lag(logged_at) OVER runs AS previous_at,
        last_landing_key,
        lag(last_landing_key) OVER runs AS previous_key
    FROM marks
    WHERE table_name IS NOT NULL AND target_schema IS NOT NULL
    WINDOW runs AS (PARTITION BY table_name, target_schema ORDER BY logged_at)
)
SELECT *, last_landing_key < previous_key AS went_back, logged_at > previous_at + INTERVAL 6 HOUR AS expired
FROM pairs
WHERE went_back OR expired
