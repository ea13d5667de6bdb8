-- A merge whose batch carries columns the table lacks.
WITH dedup_before AS (
    SELECT * FROM ledger_updates WHERE inserted_timestamp < TIMESTAMP '2025-11-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY update_id, migration_id ORDER BY inserted_timestamp DESC, update_json DESC) = 1
),
ev_before AS (
    SELECT d.migration_id, e.key AS event_id, d.update_id,
           CAST(replace(json_extract_string(d.update_json, '$.effective_at'), 'Z', '') AS TIMESTAMP) AS effective_at,
           json_extract_string(e.value, '$.event_type') AS event_type, json_extract_string(e.value, '$.choice') AS choice,
           d.inserted_timestamp AS _inserted_timestamp, TIMESTAMP '2025-11-01 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-11-01 00:00:00' AS modified_timestamp,
           json_extract_string(e.value, '$.template_id') AS template_id
    FROM dedup_before d, json_each(json_extract(d.update_json, '$.events_by_id')) e
),
dedup_since AS (
    SELECT * FROM ledger_updates WHERE inserted_timestamp >= TIMESTAMP '2025-11-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY update_id, migration_id ORDER BY inserted_timestamp DESC, update_json DESC) = 1
),
ev_since AS (
    SELECT d.migration_id, e.key AS event_id, d.update_id,
           CAST(replace(json_extract_string(d.update_json, '$.effective_at'), 'Z', '') AS TIMESTAMP) AS effective_at,
           json_extract_string(e.value, '$.event_type') AS event_type, json_extract_string(e.value, '$.choice') AS choice,
           d.inserted_timestamp AS _inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp,
           json_extract_string(e.value, '$.template_id') AS template_id
    FROM dedup_since d, json_each(json_extract(d.update_json, '$.events_by_id')) e
)
SELECT t.migration_id, t.event_id, t.update_id, t.effective_at, t.choice, t._inserted_timestamp, t.inserted_timestamp,
       t.modified_timestamp, CAST(NULL AS VARCHAR) AS event_type, CAST(NULL AS VARCHAR) AS template_id
FROM ev_before t
WHERE NOT EXISTS (SELECT 1 FROM ev_since b WHERE b.migration_id = t.migration_id AND b.event_id = t.event_id)
UNION ALL
SELECT b.migration_id, b.event_id, b.update_id, b.effective_at, b.choice, b._inserted_timestamp,
       coalesce(t.inserted_timestamp, b.inserted_timestamp), b.modified_timestamp, b.event_type, b.template_id
FROM ev_since b LEFT JOIN ev_before t ON b.migration_id = t.migration_id AND b.event_id = t.event_id
