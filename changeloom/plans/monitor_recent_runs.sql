-- DuckDB: the newest 100 events of the hour before 2025-03-15.
SELECT logged_at, record_type, run_status, record_attributes
FROM run_events
WHERE logged_at >= TIMESTAMP '2025-03-14 23:00:00'
ORDER BY logged_at DESC, record_attributes NULLS LAST, record_type, run_status
LIMIT 100
