-- DuckDB: the holes in the offsets of each topic partition.
WITH records AS (
    SELECT 'subscription' AS table_name, record_metadata FROM landing_subscription
    UNION ALL SELECT 'invoice_line', record_metadata FROM landing_invoice_line
    UNION ALL SELECT 'member', record_metadata FROM landing_member
    UNION ALL SELECT table_name, record_metadata FROM landing_minor
    WHERE table_name NOT IN ('subscription', 'invoice_line', 'member')
), offsets AS (
    SELECT DISTINCT
        table_name,
        doc ->> 'topic' AS topic,
        TRY_CAST(doc ->> 'partition' AS BIGINT) AS partition_no,
        TRY_CAST(doc ->> 'offset' AS BIGINT) AS high
    FROM (SELECT *, TRY_CAST(record_metadata AS JSON) AS doc FROM records)
)
SELECT table_name, topic, partition_no, low + 1 AS gap_start, high - 1 AS gap_end, high - low - 1 AS missing_count
FROM (SELECT *, lag(high) OVER (PARTITION BY table_name, topic, partition_no ORDER BY high) AS low FROM offsets)
WHERE topic IS NOT NULL AND partition_no IS NOT NULL AND high - low > 1
