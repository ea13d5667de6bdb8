-- Negative amounts.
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
prices_hourly AS (
    SELECT hour, CAST(NULL AS VARCHAR) AS token_address, symbol, name, decimals, CAST(price AS DOUBLE) AS price, blockchain,
           true AS is_native, is_deprecated, is_imputed, true AS token_is_verified,
           md5(concat_ws('-', '_dbt_utils_surrogate_key_null_', strftime(hour, '%Y-%m-%d %H:%M:%S.%g'))) AS ez_prices_hourly_id,
           TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM token_prices WHERE blockchain = 'amuletnet'
    QUALIFY row_number() OVER (PARTITION BY hour ORDER BY modified_timestamp DESC, price DESC, symbol DESC) = 1
),
token_transfers_usd AS (
    SELECT t.update_id, t.migration_id, t.record_time, t.effective_at, t.event_id, t.event_index, t.choice, t.output_index,
           t.sender, t.provider, t.receiver, t.amount AS amount_raw, t.amount,
           round(CAST(t.amount AS DOUBLE) * p.price, 2) AS amount_usd, p.price, p.symbol, p.decimals,
           true AS token_is_verified, t.receiver_fee_ratio, t.tx_kind, t.fact_transfer_id AS ez_token_transfers_id,
           TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM transfers t LEFT JOIN prices_hourly p ON date_trunc('hour', t.effective_at) = p.hour
)
SELECT migration_id, event_id, output_index, amount FROM token_transfers_usd WHERE amount < 0
