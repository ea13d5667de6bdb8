-- De-duplicated updates with envelope, sorted event ids and event count.
WITH dedup AS (
    SELECT * FROM ledger_updates
    QUALIFY row_number() OVER (PARTITION BY update_id, migration_id ORDER BY inserted_timestamp DESC, update_json DESC) = 1
),
silver_updates AS (
    SELECT update_id, migration_id, record_time,
           CAST(replace(json_extract_string(update_json, '$.effective_at'), 'Z', '') AS TIMESTAMP) AS effective_at,
           json_extract_string(update_json, '$.synchronizer_id') AS synchronizer_id,
           json_extract_string(update_json, '$.workflow_id') AS workflow_id,
           CAST(json_extract(update_json, '$.root_event_ids') AS VARCHAR[]) AS root_event_ids,
           coalesce(list_sort(json_keys(json_extract(update_json, '$.events_by_id'))), []) AS event_ids,
           CAST(len(coalesce(json_keys(json_extract(update_json, '$.events_by_id')), [])) AS BIGINT) AS event_count,
           inserted_timestamp AS _inserted_timestamp,
           TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM dedup
)
SELECT * FROM silver_updates
