-- DuckDB: how long records waited for a covering run, comparing every record with every run.
WITH records AS (
    SELECT 'subscription' AS table_name, landing_key, dw_created_date FROM landing_subscription
    UNION ALL SELECT 'invoice_line', landing_key, dw_created_date FROM landing_invoice_line
    UNION ALL SELECT 'member', landing_key, dw_created_date FROM landing_member
), runs AS (
    SELECT doc ->> 'table_name' AS loaded, logged_at, TRY_CAST(doc ->> 'last_landing_key' AS BIGINT) AS reached
    FROM (SELECT *, TRY_CAST(record_attributes AS JSON) AS doc FROM run_events)
    WHERE record_type = 'INFO' AND run_status = 'SUCCESS'
        AND (doc ->> 'operation') = 'STREAMS_PROCESSOR' AND (doc ->> 'schema') = 'IMPORT'
), waits AS (
    SELECT
        table_name,
        CAST(dw_created_date AS DATE) AS load_date,
        (epoch_us(min(logged_at)) - epoch_us(dw_created_date)) // 1000000 AS waited
    FROM records
    LEFT JOIN runs ON loaded = table_name AND logged_at >= dw_created_date AND reached >= landing_key
    GROUP BY table_name, landing_key, dw_created_date
)
SELECT
    table_name,
    load_date,
    count(waited) AS covered_records,
    count(*) - count(waited) AS waiting_records,
    list(waited ORDER BY waited NULLS LAST)[(count(waited) * 50 + 99) // 100] AS p50_seconds,
    list(waited ORDER BY waited NULLS LAST)[(count(waited) * 95 + 99) // 100] AS p95_seconds,
    max(waited) AS max_seconds
FROM waits
GROUP BY table_name, load_date
