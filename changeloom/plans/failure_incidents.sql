-- DuckDB: stretches of failed loads with no success between them.
WITH loads AS (
    SELECT
        doc ->> 'table_name' AS table_name,
        doc ->> 'schema' AS target_schema,
        doc ->> 'error' AS error_text,
        logged_at,
        run_status = 'FAILED' AS failed,
        record_type = 'INFO' AND run_status = 'SUCCESS' AS succeeded
    FROM (SELECT DISTINCT *, TRY_CAST(record_attributes AS JSON) AS doc FROM run_events)
    WHERE (doc ->> 'operation') = 'STREAMS_PROCESSOR'
), failed_loads AS (
    SELECT *, (
        SELECT min(later.logged_at)
        FROM loads AS later
        WHERE later.succeeded AND later.logged_at >= loads.logged_at
            AND later.table_name = loads.table_name AND later.target_schema = loads.target_schema
    ) AS recovered_at
    FROM loads
    WHERE failed AND table_name IS NOT NULL AND target_schema IS NOT NULL
)
SELECT
    table_name,
    target_schema,
    min(logged_at) AS started_at,
    max(logged_at) AS last_failed_at,
    count(*) AS failures,
    first(error_text ORDER BY logged_at, error_text NULLS LAST) AS first_error,
    recovered_at,
    (epoch_us(recovered_at) - epoch_us(min(logged_at))) // 1000000 AS recovery_seconds
FROM failed_loads
GROUP BY table_name, target_schema, recovered_at
