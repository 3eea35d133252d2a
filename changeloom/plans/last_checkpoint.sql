-- DuckDB: each table and schema's resume position on 2025-03-15, with and without the six-hour limit.
WITH marks AS (
    SELECT
        doc ->> 'table_name' AS table_name,
        doc ->> 'schema' AS target_schema,
        CASE WHEN record_type = 'INFO' AND run_status = 'SUCCESS' THEN logged_at END AS succeeded_at,
        coalesce(TRY_CAST(doc ->> 'last_landing_key' AS BIGINT), 0) AS reached
    FROM (SELECT *, TRY_CAST(record_attributes AS JSON) AS doc FROM run_events)
)
SELECT
    table_name,
    target_schema,
    CASE WHEN succeeded_at >= TIMESTAMP '2025-03-14 18:00:00' THEN reached ELSE 0 END AS last_landing_key,
    CASE WHEN succeeded_at >= TIMESTAMP '2025-03-14 18:00:00' THEN succeeded_at END AS logged_at,
    CASE WHEN succeeded_at IS NOT NULL THEN reached ELSE 0 END AS unlimited_key
FROM marks
WHERE table_name IS NOT NULL AND target_schema IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY table_name, target_schema ORDER BY succeeded_at DESC NULLS LAST, reached DESC
) = 1
