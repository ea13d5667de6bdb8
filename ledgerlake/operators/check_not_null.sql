-- Transfers without outputs.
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
transfers AS (
    SELECT e.update_id, e.migration_id, e.record_time, e.effective_at, e.event_id, e.event_index, e.choice,
           CAST(o.key AS BIGINT) AS output_index,
           json_extract_string(e.ev, '$.choice_argument.transfer.sender') AS sender,
           json_extract_string(e.ev, '$.choice_argument.transfer.provider') AS provider,
           coalesce(json_extract_string(o.value, '$.receiver'), json_extract_string(e.ev, '$.choice_argument.transfer.sender')) AS receiver,
           coalesce(CAST(json_extract_string(o.value, '$.amount') AS DECIMAL(38,10)), CAST(0 AS DECIMAL(38,10))) AS amount,
           CAST(json_extract_string(o.value, '$.receiverFeeRatio') AS DECIMAL(38,10)) AS receiver_fee_ratio,
           json_extract_string(e.ev, '$.exercise_result.meta.values."splice.lfdecentralizedtrust.org/tx-kind"') AS tx_kind,
           md5(concat_ws('-', coalesce(CAST(e.event_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(CAST(o.key AS BIGINT) AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS fact_transfer_id,
           TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp,
           CAST(json_extract_string(e.ev, '$.exercise_result.summary.outputFees[' || o.key || ']') AS DECIMAL(38,10)) AS output_fee
    FROM events e, json_each(json_extract(e.ev, '$.choice_argument.transfer.outputs')) o
    WHERE e.choice = 'AmuletRules_Transfer'
),
summary AS (
    SELECT update_id, migration_id, record_time, effective_at, event_id, event_index, choice, CAST(json_extract(ev, '$.acting_parties') AS VARCHAR[]) AS acting_parties,
           json_extract_string(ev, '$.choice_argument.transfer.sender') AS sender, json_extract_string(ev, '$.choice_argument.transfer.provider') AS provider,
           (SELECT list(t.receiver ORDER BY t.output_index) FROM transfers t WHERE t.migration_id = e.migration_id AND t.event_id = e.event_id) AS receivers,
           CAST(json_extract_string(ev, '$.exercise_result.summary.senderChangeFee') AS DECIMAL(38,10)) AS sender_change_fee,
           CAST(json_extract_string(ev, '$.exercise_result.summary.holdingFees') AS DECIMAL(38,10)) AS holding_fees,
           (SELECT CAST(count(*) AS BIGINT) FROM transfers t WHERE t.migration_id = e.migration_id AND t.event_id = e.event_id) AS n_out,
           (SELECT sum(t.receiver_fee_ratio) FROM transfers t WHERE t.migration_id = e.migration_id AND t.event_id = e.event_id) AS total_receiver_fee_ratio,
           (SELECT sum(t.output_fee) FROM transfers t WHERE t.migration_id = e.migration_id AND t.event_id = e.event_id) AS total_output_fees,
           CAST(json_extract_string(ev, '$.exercise_result.summary.amuletPrice') AS DECIMAL(38,10)) AS amulet_price,
           CAST(json_extract_string(ev, '$.exercise_result.summary.inputAmuletAmount') AS DECIMAL(38,10)) AS input_amulet_amount,
           CAST(json_extract_string(ev, '$.exercise_result.summary.senderChangeAmount') AS DECIMAL(38,10)) AS sender_change_amount,
           json_extract_string(ev, '$.choice_argument.expectedDso') AS expected_dso,
           json_extract_string(ev, '$.choice_argument.context.featuredAppRight') AS featured_app_right,
           json_extract_string(ev, '$.choice_argument.context.openMiningRound') AS open_mining_round,
           CAST(json_extract_string(ev, '$.exercise_result.round.number') AS BIGINT) AS round_number,
           json_extract_string(ev, '$.exercise_result.senderChangeAmulet') AS sender_change_amulet,
           json_extract_string(ev, '$.exercise_result.meta.values."splice.lfdecentralizedtrust.org/tx-kind"') AS tx_kind, contract_id, template_id, CAST(json_extract_string(ev, '$.consuming') AS BOOLEAN) AS consuming,
           md5(concat_ws('-', coalesce(CAST(event_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS fact_transfer_summary_id, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM events e WHERE choice = 'AmuletRules_Transfer'
)
SELECT migration_id, event_id FROM summary WHERE n_out = 0
