-- Transfers collecting validator rewards.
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
rewards AS (
    SELECT update_id, migration_id, record_time, effective_at, event_id, event_index, choice, CAST(json_extract(ev, '$.acting_parties') AS VARCHAR[]) AS acting_parties,
           CAST(json_extract_string(ev, '$.choice_argument.context.issuingMiningRounds[0][0].number') AS BIGINT) AS mining_round,
           json_extract_string(ev, '$.choice_argument.transfer.sender') AS validator_party,
           CAST(json_extract_string(ev, '$.exercise_result.meta.values."amulet.splice.lfdecentralizedtrust.org/validator-rewards"') AS DECIMAL(38,10)) AS reward_amount,
           CAST(json_extract_string(ev, '$.exercise_result.meta.values."splice.lfdecentralizedtrust.org/burned"') AS DECIMAL(38,10)) AS burned_amount,
           CAST(json_extract_string(ev, '$.exercise_result.meta.values."amulet.splice.lfdecentralizedtrust.org/validator-rewards"') AS DECIMAL(38,10)) - CAST(json_extract_string(ev, '$.exercise_result.meta.values."splice.lfdecentralizedtrust.org/burned"') AS DECIMAL(38,10)) AS net_reward_amount,
           CAST(json_extract_string(ev, '$.exercise_result.round.number') AS BIGINT) AS round_number, contract_id, md5(concat_ws('-', coalesce(CAST(event_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS fact_validator_reward_id, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM events
    WHERE choice = 'AmuletRules_Transfer'
      AND json_extract(ev, '$.exercise_result.meta.values."amulet.splice.lfdecentralizedtrust.org/validator-rewards"') IS NOT NULL
)
SELECT * FROM rewards
