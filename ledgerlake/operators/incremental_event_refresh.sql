-- Silver events after an initial build and an incremental merge with a five-minute lookback.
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
dedup_changed AS (
    SELECT * FROM ledger_updates WHERE inserted_timestamp >= TIMESTAMP '2025-11-01 00:00:00' - INTERVAL 5 MINUTE
    QUALIFY row_number() OVER (PARTITION BY update_id, migration_id ORDER BY inserted_timestamp DESC, update_json DESC) = 1
),
ev_changed AS (
    SELECT d.migration_id, e.key AS event_id, d.update_id,
           CAST(replace(json_extract_string(d.update_json, '$.effective_at'), 'Z', '') AS TIMESTAMP) AS effective_at,
           json_extract_string(e.value, '$.event_type') AS event_type, json_extract_string(e.value, '$.choice') AS choice,
           d.inserted_timestamp AS _inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp,
           json_extract_string(e.value, '$.template_id') AS template_id
    FROM dedup_changed d, json_each(json_extract(d.update_json, '$.events_by_id')) e
)
, bounds AS (SELECT min(CAST(effective_at AS DATE)) AS lo, max(CAST(effective_at AS DATE)) AS hi FROM ev_changed),
  inside AS (SELECT t.* FROM ev_before t, bounds WHERE CAST(t.effective_at AS DATE) BETWEEN lo AND hi)
SELECT migration_id, event_id, effective_at, update_id, event_type, choice, _inserted_timestamp, inserted_timestamp, modified_timestamp
FROM ev_before t, bounds WHERE NOT (CAST(t.effective_at AS DATE) BETWEEN lo AND hi)
UNION ALL
SELECT migration_id, event_id, effective_at, update_id, event_type, choice, _inserted_timestamp, inserted_timestamp, modified_timestamp
FROM inside t
WHERE NOT EXISTS (SELECT 1 FROM ev_changed b WHERE b.effective_at = t.effective_at AND b.migration_id = t.migration_id AND b.event_id = t.event_id)
UNION ALL
SELECT b.migration_id, b.event_id, b.effective_at, b.update_id, b.event_type, b.choice, b._inserted_timestamp,
       coalesce(t.inserted_timestamp, b.inserted_timestamp), b.modified_timestamp
FROM ev_changed b LEFT JOIN inside t ON b.effective_at = t.effective_at AND b.migration_id = t.migration_id AND b.event_id = t.event_id
