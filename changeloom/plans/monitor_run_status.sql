-- DuckDB: the newest 100 events of the week before 2025-03-15.
SELECT
    doc ->> 'table_name' AS table_name,
    doc ->> 'operation' AS operation,
    run_status,
    logged_at,
    TRY_CAST(doc ->> 'record_processed' AS BIGINT) AS records
FROM (SELECT *, TRY_CAST(record_attributes AS JSON) AS doc FROM run_events)
WHERE logged_at >= TIMESTAMP '2025-03-08'
ORDER BY logged_at DESC, table_name NULLS LAST, operation NULLS LAST, run_status, records NULLS LAST
LIMIT 100
