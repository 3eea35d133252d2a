-- DuckDB: the latest run of each table, schema and operation in the week before 2025-03-15.
WITH runs AS (
    SELECT
        doc ->> 'table_name' AS table_name,
        doc ->> 'schema' AS target_schema,
        doc ->> 'operation' AS operation,
        run_status,
        logged_at,
        TRY_CAST(doc ->> 'record_processed' AS BIGINT) AS records
    FROM (SELECT *, TRY_CAST(record_attributes AS JSON) AS doc FROM run_events)
)
SELECT *
FROM runs
WHERE table_name IS NOT NULL AND logged_at >= TIMESTAMP '2025-03-08'
QUALIFY row_number() OVER (
    PARTITION BY table_name, target_schema, operation ORDER BY logged_at DESC, run_status, records DESC NULLS LAST
) = 1
