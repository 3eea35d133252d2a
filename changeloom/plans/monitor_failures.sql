-- DuckDB: the failed runs since the day before 2025-03-15.
SELECT
    logged_at, record_type, run_status, record_attributes,
    doc ->> 'table_name' AS table_name,
    doc ->> 'schema' AS target_schema,
    doc ->> 'error' AS error_text
FROM (SELECT *, TRY_CAST(record_attributes AS JSON) AS doc FROM run_events)
WHERE run_status = 'FAILED' AND logged_at >= TIMESTAMP '2025-03-14'
ORDER BY logged_at DESC
