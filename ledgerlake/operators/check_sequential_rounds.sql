-- Rounds not following the previous by one.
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
round_opens AS (
    SELECT update_id, migration_id, record_time, effective_at, event_id, event_index, CAST(json_extract_string(ev, '$.create_arguments.round.number') AS BIGINT) AS round_number, CAST(replace(json_extract_string(ev, '$.create_arguments.opensAt'), 'Z', '') AS TIMESTAMP) AS opens_at,
           CAST(replace(json_extract_string(ev, '$.create_arguments.targetClosesAt'), 'Z', '') AS TIMESTAMP) AS target_closes_at,
           CAST(json_extract_string(ev, '$.create_arguments.issuancePerFeaturedAppRewardCoupon') AS DECIMAL(38,10)) AS issuance_per_featured_app_coupon,
           CAST(json_extract_string(ev, '$.create_arguments.issuancePerUnfeaturedAppRewardCoupon') AS DECIMAL(38,10)) AS issuance_per_unfeatured_app_coupon,
           CAST(json_extract_string(ev, '$.create_arguments.issuancePerValidatorRewardCoupon') AS DECIMAL(38,10)) AS issuance_per_validator_coupon,
           CAST(json_extract_string(ev, '$.create_arguments.issuancePerSvRewardCoupon') AS DECIMAL(38,10)) AS issuance_per_sv_coupon,
           CAST(json_extract_string(ev, '$.create_arguments.optIssuancePerValidatorFaucetCoupon') AS DECIMAL(38,10)) AS issuance_per_validator_faucet_coupon,
           json_extract_string(ev, '$.create_arguments.dso') AS dso_party, contract_id, template_id, CAST(replace(json_extract_string(ev, '$.created_at'), 'Z', '') AS TIMESTAMP) AS created_at,
           CAST(json_extract(ev, '$.signatories') AS VARCHAR[]) AS signatories, CAST(json_extract(ev, '$.observers') AS VARCHAR[]) AS observers,
           md5(concat_ws('-', coalesce(CAST(CAST(json_extract_string(ev, '$.create_arguments.round.number') AS BIGINT) AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS fact_open_round_id, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM events WHERE event_type = 'created_event' AND template_id LIKE '%IssuingMiningRound'
)
SELECT round_number, previous_round_number FROM (
  SELECT round_number, lag(round_number) OVER (ORDER BY round_number) AS previous_round_number
  FROM round_opens WHERE effective_at < TIMESTAMP '2025-12-01 00:00:00' - INTERVAL 4 HOUR AND round_number IS NOT NULL)
WHERE previous_round_number IS NOT NULL AND round_number <> previous_round_number + 1
