-- Lock releases per day and action.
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
unlocks AS (
    SELECT a.update_id, a.migration_id, a.record_time, a.effective_at, a.event_id, a.event_index, a.choice,
           CAST(json_extract(a.ev, '$.acting_parties') AS VARCHAR[]) AS acting_parties,
           CASE WHEN a.choice = 'LockedAmulet_Unlock' THEN 'unlock' ELSE 'expire_lock' END AS unlock_action,
           json_extract_string(a.ev, '$.choice_argument.openRoundCid') AS open_round_cid,
           json_extract_string(a.ev, '$.exercise_result.amuletSum.amulet') AS unlocked_amulet_cid,
           CAST(json_extract_string(a.ev, '$.exercise_result.amuletSum.amuletPrice') AS DECIMAL(38,10)) AS amulet_price,
           CAST(json_extract_string(a.ev, '$.exercise_result.amuletSum.round.number') AS BIGINT) AS round_number,
           json_extract_string(a.ev, '$.exercise_result.meta.values."splice.lfdecentralizedtrust.org/reason"') AS unlock_reason, json_extract_string(a.ev, '$.exercise_result.meta.values."splice.lfdecentralizedtrust.org/tx-kind"') AS tx_kind,
           CAST(json_extract_string(b.ev, '$.create_arguments.amount.initialAmount') AS DECIMAL(38,10)) AS unlocked_amount,
           CAST(json_extract_string(b.ev, '$.create_arguments.amount.createdAt.number') AS BIGINT) AS created_at_round,
           CAST(json_extract_string(b.ev, '$.create_arguments.amount.ratePerRound.rate') AS DECIMAL(38,10)) AS rate_per_round,
           json_extract_string(b.ev, '$.create_arguments.owner') AS owner,
           CAST(replace(json_extract_string(b.ev, '$.created_at'), 'Z', '') AS TIMESTAMP) AS amulet_created_at,
           a.event_type, a.contract_id AS locked_amulet_contract_id, CAST(json_extract_string(a.ev, '$.consuming') AS BOOLEAN) AS consuming,
           b.contract_id AS created_amulet_contract_id, md5(concat_ws('-', coalesce(CAST(a.event_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS fact_amulet_unlocks_id, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM events a
    LEFT JOIN events b ON b.event_type = 'created_event' AND b.template_id LIKE '%:Amulet'
         AND b.update_id = a.update_id AND b.contract_id = json_extract_string(a.ev, '$.exercise_result.amuletSum.amulet')
    WHERE a.is_root_event AND a.choice IN ('LockedAmulet_Unlock', 'LockedAmulet_OwnerExpireLock')
)
SELECT CAST(effective_at AS DATE) AS day, unlock_action, count(*) AS n_unlocks, count(DISTINCT locked_amulet_contract_id) AS n_locks,
       sum(unlocked_amount) AS unlocked_amount, count(*) FILTER (WHERE created_amulet_contract_id IS NULL) AS n_without_amulet
FROM unlocks GROUP BY ALL
