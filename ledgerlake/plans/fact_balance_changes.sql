-- One row per reported balance change.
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
balance_changes AS (
    SELECT e.update_id, e.migration_id, e.record_time, e.effective_at, e.event_id, e.event_index, e.choice,
           CAST(json_extract(e.ev, '$.acting_parties') AS VARCHAR[]) AS acting_parties,
           json_extract_string(p.value, '$[0]') AS party,
           CAST(json_extract_string(p.value, '$[1].changeToHoldingFeesRate') AS DECIMAL(38,10)) AS change_to_holding_fees_rate,
           CAST(json_extract_string(p.value, '$[1].changeToInitialAmountAsOfRoundZero') AS DECIMAL(38,10)) AS change_to_initial_amount,
           CAST(json_extract_string(e.ev, '$.exercise_result.summary.amuletPrice') AS DECIMAL(38,10)) AS amulet_price,
           md5(concat_ws('-', coalesce(CAST(e.event_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(json_extract_string(p.value, '$[0]') AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS fact_balance_change_id, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM events e, json_each(json_extract(e.ev, '$.exercise_result.summary.balanceChanges')) p
    WHERE json_type(json_extract(e.ev, '$.exercise_result.summary.balanceChanges')) = 'ARRAY'
)
SELECT * FROM balance_changes
