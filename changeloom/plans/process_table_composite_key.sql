-- DuckDB: invoice_line after its pending records are merged on 2025-03-15.
WITH resume AS (
    SELECT coalesce((
        SELECT coalesce(TRY_CAST(doc ->> 'last_landing_key' AS BIGINT), 0) AS reached
        FROM (SELECT *, TRY_CAST(record_attributes AS JSON) AS doc FROM run_events)
        WHERE record_type = 'INFO' AND run_status = 'SUCCESS' AND logged_at >= TIMESTAMP '2025-03-14 18:00:00'
            AND (doc ->> 'table_name') = 'invoice_line' AND (doc ->> 'schema') = 'IMPORT'
        ORDER BY logged_at DESC, reached DESC
        LIMIT 1
    ), 0) AS reached
), batch AS (
    SELECT landing_key, TRY_CAST(record_metadata AS JSON) AS meta, TRY_CAST(record_content AS JSON) AS body
    FROM landing_invoice_line
    WHERE landing_key > (SELECT reached FROM resume) AND json_type(body) = 'OBJECT'
), decoded AS (
    SELECT
        landing_key,
        coalesce(TRY_CAST(meta ->> '$.key.invoice_id' AS BIGINT), TRY_CAST(body ->> 'invoice_id' AS BIGINT))
            AS invoice_id,
        coalesce(TRY_CAST(meta ->> '$.key.line_no' AS BIGINT), TRY_CAST(body ->> 'line_no' AS BIGINT)) AS line_no,
        coalesce(meta ->> '$.headers.__op', body ->> '__op') AS op,
        list_filter(
            [TRY_CAST(meta ->> '$.headers.__source_ts_ms' AS BIGINT), TRY_CAST(body ->> '__source_ts_ms' AS BIGINT)],
            lambda ms: ms BETWEEN -62135596800000 AND 253402300799999
        )[1] AS source_ms,
        coalesce(TRY_CAST(meta ->> '$.headers.__lsn' AS BIGINT), TRY_CAST(body ->> '__lsn' AS BIGINT)) AS lsn,
        epoch_ms(list_filter(
            [TRY_CAST(meta ->> 'CreateTime' AS BIGINT)], lambda ms: ms BETWEEN -62135596800000 AND 253402300799999
        )[1]) AS record_time
    FROM batch
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_id, line_no ORDER BY source_ms DESC NULLS FIRST, lsn DESC NULLS FIRST, landing_key DESC
    ) AS age
    FROM decoded
    WHERE invoice_id IS NOT NULL AND line_no IS NOT NULL
), winners AS (
    SELECT
        invoice_id, line_no,
        first(op ORDER BY age) AS last_op,
        first(record_time ORDER BY age) AS last_time,
        first(op ORDER BY age) FILTER (WHERE op <> 'd') AS upsert_op,
        min(age) FILTER (WHERE op <> 'd') AS upsert_age
    FROM ranked
    GROUP BY invoice_id, line_no
), cells AS (
    SELECT
        landing_key, field,
        body ->> field AS content,
        content IS NOT DISTINCT FROM '__debezium_unavailable_value' AS left_out,
        bool_or(left_out) OVER (PARTITION BY field) AS flagged
    FROM (SELECT *, unnest(json_keys(body)) AS field FROM batch)
    WHERE field IN ('subscription_id', 'sku', 'quantity', 'amount', 'memo')
), chosen AS (
    SELECT invoice_id, line_no, field, first(content ORDER BY age) AS content
    FROM cells JOIN ranked USING (landing_key) JOIN winners USING (invoice_id, line_no)
    WHERE CASE WHEN flagged THEN NOT left_out ELSE age = upsert_age END
    GROUP BY invoice_id, line_no, field
), images AS (
    SELECT invoice_id, line_no, map(list(field), list(content)) AS image
    FROM chosen
    GROUP BY invoice_id, line_no
), paired AS (
    SELECT
        *,
        is_stored IS NULL AND upsert_op IS NOT NULL AS inserted,
        coalesce(is_stored AND last_op <> 'd', false) AS updated,
        coalesce(last_op = 'd' AND (inserted OR NOT is_deleted), false) AS deleted,
        -- The columns that the batch sets: all but the flagged ones that no change of the key sent.
        CASE WHEN inserted OR updated THEN list_concat(map_keys(image), (
            SELECT list(field)
            FROM (SELECT unnest(['subscription_id', 'sku', 'quantity', 'amount', 'memo']) AS field)
            WHERE field NOT IN (SELECT field FROM cells WHERE flagged)
        )) END AS taken
    FROM (SELECT *, true AS is_stored FROM import_invoice_line)
    FULL JOIN (SELECT * FROM winners LEFT JOIN images USING (invoice_id, line_no)) USING (invoice_id, line_no)
)
SELECT
    invoice_id,
    line_no,
    if(list_contains(taken, 'subscription_id'), TRY_CAST(image['subscription_id'] AS BIGINT), subscription_id)
        AS subscription_id,
    if(list_contains(taken, 'sku'), image['sku'], sku) AS sku,
    if(
        list_contains(taken, 'quantity'),
        TRY_CAST(regexp_extract(image['quantity'], '^-?\d+(\.\d+)?$') AS DOUBLE),
        quantity
    ) AS quantity,
    if(list_contains(taken, 'amount'), TRY_CAST(image['amount'] AS DECIMAL(12, 2)), amount) AS amount,
    if(list_contains(taken, 'memo'), image['memo'], memo) AS memo,
    if(inserted, TIMESTAMP '2025-03-15', dw_created_date) AS dw_created_date,
    if(updated OR (inserted AND upsert_op = 'u'), TIMESTAMP '2025-03-15', dw_updated_date) AS dw_updated_date,
    CASE WHEN deleted THEN last_time WHEN NOT updated THEN dw_deleted_date END AS dw_deleted_date,
    if(deleted OR inserted OR updated, deleted, is_deleted) AS is_deleted,
    CASE WHEN deleted THEN 'd' WHEN inserted OR updated THEN upsert_op ELSE record_change_flag END
        AS record_change_flag
FROM paired
WHERE is_stored OR inserted
