-- DuckDB: the row counts of the newest 50 events that name a table.
SELECT
    doc ->> 'table_name' AS table_name,
    TRY_CAST(doc ->> 'record_processed' AS BIGINT) AS records,
    TRY_CAST(doc ->> 'insert_count' AS BIGINT) AS inserts,
    TRY_CAST(doc ->> 'update_count' AS BIGINT) AS updates,
    TRY_CAST(doc ->> 'delete_count' AS BIGINT) AS deletes,
    logged_at
FROM (SELECT *, TRY_CAST(record_attributes AS JSON) AS doc FROM run_events)
WHERE table_name IS NOT NULL
ORDER BY logged_at DESC, table_name, records NULLS LAST, inserts NULLS LAST, updates NULLS LAST, deletes NULLS LAST
LIMIT 50
