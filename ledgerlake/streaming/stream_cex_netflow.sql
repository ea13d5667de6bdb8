-- Net exchange flows from the newest copy of each update across landed pages.
WITH dedup_pages AS (
    SELECT json_extract_string(t.value, '$.update_id') AS update_id,
           CAST(json_extract_string(t.value, '$.migration_id') AS BIGINT) AS migration_id,
           CAST(replace(json_extract_string(t.value, '$.record_time'), 'Z', '') AS TIMESTAMP) AS record_time,
           CAST(t.value AS VARCHAR) AS update_json, CAST(NULL AS TIMESTAMP) AS inserted_timestamp
    FROM feed_pages p, json_each(CASE WHEN length(p.response) > 10 AND json_valid(p.response) THEN json_extract(p.response, '$.transactions') END) t
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(t.value, '$.update_id'), CAST(json_extract_string(t.value, '$.migration_id') AS BIGINT)
                               ORDER BY p.fetched_at DESC, p.page_id DESC) = 1
),
events_pages AS (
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
    FROM dedup_pages d, json_each(json_extract(d.update_json, '$.events_by_id')) e
),
transfers_pages AS (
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
    FROM events_pages e, json_each(json_extract(e.ev, '$.choice_argument.transfer.outputs')) o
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
priced_pages AS (
    SELECT t.update_id, t.migration_id, t.record_time, t.effective_at, t.event_id, t.event_index, t.choice, t.output_index,
           t.sender, t.provider, t.receiver, t.amount AS amount_raw, t.amount,
           round(CAST(t.amount AS DOUBLE) * p.price, 2) AS amount_usd, p.price, p.symbol, p.decimals,
           true AS token_is_verified, t.receiver_fee_ratio, t.tx_kind, t.fact_transfer_id AS ez_token_transfers_id,
           TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM transfers_pages t LEFT JOIN prices_hourly p ON date_trunc('hour', t.effective_at) = p.hour
),
dim_labels AS (
    SELECT blockchain, creator, address, label_type, label_subtype, project_name AS label, address_name,
           labels_combined_id AS dim_labels_id, inserted_timestamp, modified_timestamp
    FROM address_labels
    WHERE blockchain = 'amuletnet'
      AND address NOT IN (SELECT address FROM address_labels WHERE blockchain = 'amuletnet' AND _is_deleted)
),
cex_pages AS (
    SELECT t.*,
           coalesce(s.label, r.label) AS exchange_name,
           CASE WHEN s.address IS NOT NULL AND r.address IS NULL THEN 'withdrawal'
                WHEN r.address IS NOT NULL AND s.address IS NULL THEN 'deposit'
                WHEN s.label IS NULL OR r.label IS NULL THEN NULL
                WHEN s.label = r.label THEN 'internal_transfer'
                ELSE 'inter_exchange_transfer' END AS direction,
           CASE WHEN s.address IS NOT NULL AND r.address IS NOT NULL AND s.label <> r.label THEN r.label END
               AS inter_exchange_transfer_receiving_exchange
    FROM priced_pages t
    LEFT JOIN (SELECT address, label FROM dim_labels WHERE label_type = 'cex') s ON t.sender = s.address
    LEFT JOIN (SELECT address, label FROM dim_labels WHERE label_type = 'cex') r ON t.receiver = r.address
    WHERE s.address IS NOT NULL OR r.address IS NOT NULL
)
SELECT exchange_name,
       coalesce(sum(amount) FILTER (WHERE direction = 'deposit'), 0) AS deposit_amount,
       coalesce(sum(amount) FILTER (WHERE direction = 'withdrawal'), 0) AS withdrawal_amount,
       coalesce(sum(amount) FILTER (WHERE direction = 'deposit'), 0) - coalesce(sum(amount) FILTER (WHERE direction = 'withdrawal'), 0) AS net_amount,
       coalesce(sum(amount_usd) FILTER (WHERE direction = 'deposit'), 0) AS deposit_usd,
       coalesce(sum(amount_usd) FILTER (WHERE direction = 'withdrawal'), 0) AS withdrawal_usd
FROM cex_pages GROUP BY exchange_name
