-- One row per created locked amulet.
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
),
locks AS (
    SELECT update_id, migration_id, record_time, effective_at, event_id, event_index,
           CAST(json_extract_string(ev, '$.create_arguments.amulet.amount.initialAmount') AS DECIMAL(38,10)) AS locked_amount,
           CAST(json_extract_string(ev, '$.create_arguments.amulet.amount.createdAt.number') AS BIGINT) AS amount_created_at_round,
           CAST(json_extract_string(ev, '$.create_arguments.amulet.amount.ratePerRound.rate') AS DECIMAL(38,10)) AS rate_per_round,
           json_extract_string(ev, '$.create_arguments.amulet.owner') AS amulet_owner,
           CAST(replace(json_extract_string(ev, '$.create_arguments.lock.expiresAt'), 'Z', '') AS TIMESTAMP) AS lock_expires_at,
           CAST(json_extract(ev, '$.create_arguments.lock.holders') AS VARCHAR[]) AS lock_holders,
           contract_id AS locked_amulet_contract_id, CAST(replace(json_extract_string(ev, '$.created_at'), 'Z', '') AS TIMESTAMP) AS created_at,
           CAST(json_extract(ev, '$.signatories') AS VARCHAR[]) AS signatories, CAST(json_extract(ev, '$.observers') AS VARCHAR[]) AS observers, json_extract_string(ev, '$.package_name') AS package_name, template_id,
           md5(concat_ws('-', coalesce(CAST(event_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS fact_lock_id, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM events WHERE event_type = 'created_event' AND template_id LIKE '%LockedAmulet'
)
SELECT * FROM locks
