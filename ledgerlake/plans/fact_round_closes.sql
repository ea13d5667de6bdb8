-- Summarizing mining rounds.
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
round_closes AS (
    SELECT update_id, migration_id, record_time, effective_at, event_id, event_index, CAST(json_extract_string(ev, '$.create_arguments.round.number') AS BIGINT) AS round_number,
           CAST(json_extract_string(ev, '$.create_arguments.issuanceConfig.amuletToIssuePerYear') AS DECIMAL(38,10)) AS amulet_to_issue_per_year, CAST(json_extract_string(ev, '$.create_arguments.issuanceConfig.validatorRewardPercentage') AS DECIMAL(38,10)) AS validator_reward_percentage,
           CAST(json_extract_string(ev, '$.create_arguments.issuanceConfig.appRewardPercentage') AS DECIMAL(38,10)) AS app_reward_percentage, CAST(json_extract_string(ev, '$.create_arguments.issuanceConfig.validatorRewardCap') AS DECIMAL(38,10)) AS validator_reward_cap,
           CAST(json_extract_string(ev, '$.create_arguments.issuanceConfig.featuredAppRewardCap') AS DECIMAL(38,10)) AS featured_app_reward_cap, CAST(json_extract_string(ev, '$.create_arguments.issuanceConfig.unfeaturedAppRewardCap') AS DECIMAL(38,10)) AS unfeatured_app_reward_cap,
           CAST(json_extract_string(ev, '$.create_arguments.issuanceConfig.optValidatorFaucetCap') AS DECIMAL(38,10)) AS validator_faucet_cap, CAST(json_extract_string(ev, '$.create_arguments.amuletPrice') AS DECIMAL(38,10)) AS amulet_price_usd,
           CAST(json_extract_string(ev, '$.create_arguments.tickDuration.microseconds') AS BIGINT) AS tick_duration_microseconds, json_extract_string(ev, '$.create_arguments.dso') AS dso_party,
           event_type, contract_id, json_extract_string(ev, '$.package_name') AS package_name, template_id, CAST(replace(json_extract_string(ev, '$.created_at'), 'Z', '') AS TIMESTAMP) AS created_at,
           CAST(json_extract(ev, '$.signatories') AS VARCHAR[]) AS signatories, CAST(json_extract(ev, '$.observers') AS VARCHAR[]) AS observers,
           md5(concat_ws('-', coalesce(CAST(CAST(json_extract_string(ev, '$.create_arguments.round.number') AS BIGINT) AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS fact_mining_round_id, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM events WHERE event_type = 'created_event' AND template_id LIKE '%SummarizingMiningRound'
)
SELECT * FROM round_closes
