-- DuckDB: each table and schema's health on 2025-03-15, once all run events have arrived.
WITH loads AS (
    SELECT
        doc ->> 'table_name' AS table_name,
        doc ->> 'schema' AS target_schema,
        CASE WHEN run_status = 'FAILED' THEN logged_at END AS failed_at,
        CASE WHEN record_type = 'INFO' AND run_status = 'SUCCESS' THEN logged_at END AS succeeded_at
    FROM (SELECT DISTINCT *, TRY_CAST(record_attributes AS JSON) AS doc FROM run_events)
    WHERE (doc ->> 'operation') = 'STREAMS_PROCESSOR'
), targets AS (
    SELECT
        table_name, target_schema, last_success_at,
        max(failed_at) AS last_failure_at,
        count(failed_at) FILTER (WHERE last_success_at IS NULL OR failed_at > last_success_at) AS open_failures
    FROM (SELECT *, max(succeeded_at) OVER (PARTITION BY table_name, target_schema) AS last_success_at FROM loads)
    WHERE table_name IS NOT NULL AND target_schema IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE
    WHEN last_success_at IS NULL OR last_success_at < TIMESTAMP '2025-03-14 18:00:00' THEN 'EXPIRED'
    WHEN open_failures > 0 THEN 'FAILING'
    ELSE 'OK' END AS health
FROM targets
