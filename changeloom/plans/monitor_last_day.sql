-- DuckDB: all events since the day before 2025-03-15.
SELECT logged_at, record_type, run_status, record_attributes
FROM run_events
WHERE logged_at >= TIMESTAMP '2025-03-14'
