-- Target rows of the batch's keys replaced by the batch.
WITH dedup_before AS (
    SELECT * FROM ledger_updates WHERE inserted_timestamp < TIMESTAMP '2025-11-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY update_id, migration_id ORDER BY inserted_timestamp DESC, update_json DESC) = 1
),
up_before AS (
    SELECT update_id, migration_id, record_time,
           CAST(replace(json_extract_string(update_json, '$.effective_at'), 'Z', '') AS TIMESTAMP) AS effective_at,
           CAST(len(coalesce(json_keys(json_extract(update_json, '$.events_by_id')), [])) AS BIGINT) AS event_count,
           inserted_timestamp AS _inserted_timestamp, TIMESTAMP '2025-11-01 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-11-01 00:00:00' AS modified_timestamp
    FROM dedup_before
),
dedup_since AS (
    SELECT * FROM ledger_updates WHERE inserted_timestamp >= TIMESTAMP '2025-11-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY update_id, migration_id ORDER BY inserted_timestamp DESC, update_json DESC) = 1
),
up_since AS (
    SELECT update_id, migration_id, record_time,
           CAST(replace(json_extract_string(update_json, '$.effective_at'), 'Z', '') AS TIMESTAMP) AS effective_at,
           CAST(len(coalesce(json_keys(json_extract(update_json, '$.events_by_id')), [])) AS BIGINT) AS event_count,
           inserted_timestamp AS _inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM dedup_since
)
SELECT update_id, migration_id, record_time, effective_at, event_count, _inserted_timestamp, inserted_timestamp, modified_timestamp FROM up_before t
WHERE NOT EXISTS (SELECT 1 FROM up_since b WHERE b.update_id = t.update_id AND b.migration_id = t.migration_id)
UNION ALL
SELECT update_id, migration_id, record_time, effective_at, event_count, _inserted_timestamp, inserted_timestamp, modified_timestamp FROM up_since
