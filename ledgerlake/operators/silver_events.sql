-- One row per event of each de-duplicated update.
WITH dedup AS (
    SELECT * FROM ledger_updates
    QUALIFY row_number() OVER (PARTITION BY update_id, migration_id ORDER BY inserted_timestamp DESC, update_json DESC) = 1
),
events AS (
    SELECT d.update_id, d.migration_id, d.record_time,
           CAST(replace(json_extract_string(d.update_json, '$.effective_at'), 'Z', '') AS TIMESTAMP) AS effective_at,
           CAST(json_extract(d.update_json, '$.root_event_ids') AS VARCHAR[]) AS root_event_ids,
           coalesce(list_contains(CAST(json_extract(d.update_json, '$.root_event_ids') AS VARCHAR[]), e.key), false) AS is_root_event,
           e.key AS event_id,
           CAST(replace(replace(e.key, d.update_id, ''), ':', '') AS BIGINT) AS event_index,
           json_extract_string(e.value, '$.event_type') AS event_type,
           json_extract_string(e.value, '$.choice') AS choice,
           json_extract_string(e.value, '$.template_id') AS template_id,
           json_extract_string(e.value, '$.contract_id') AS contract_id,
           d.inserted_timestamp AS _inserted_timestamp,
           e.value AS ev
    FROM dedup d, json_each(json_extract(d.update_json, '$.events_by_id')) e
)
SELECT update_id, migration_id, record_time, effective_at, root_event_ids, is_root_event, event_id, event_index, event_type, choice, template_id, _inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp, 'run-0001' AS _invocation_id FROM events
