-- Onboarding funnel per month.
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
onb_requests AS (
    SELECT update_id, migration_id, record_time, effective_at, event_id, event_index, choice, CAST(json_extract(ev, '$.acting_parties') AS VARCHAR[]) AS acting_parties, CAST(json_extract(ev, '$.child_event_ids') AS VARCHAR[]) AS child_event_ids, CAST(json_extract_string(ev, '$.consuming') AS BOOLEAN) AS consuming, json_extract_string(ev, '$.choice_argument.candidateName') AS candidate_name,
           json_extract_string(ev, '$.choice_argument.candidateParticipantId') AS candidate_participant_id, json_extract_string(ev, '$.choice_argument.candidateParty') AS candidate_party,
           json_extract_string(ev, '$.choice_argument.sponsor') AS sponsor, json_extract_string(ev, '$.choice_argument.token') AS onboarding_token,
           json_extract_string(ev, '$.exercise_result.onboardingRequest') AS onboarding_request_contract_id, event_type, contract_id, json_extract_string(ev, '$.package_name') AS package_name, template_id, json_extract_string(ev, '$.interface_id') AS interface_id,
           md5(concat_ws('-', coalesce(CAST(event_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS fact_sv_onboarding_request_id, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM events WHERE choice = 'DsoRules_StartSvOnboarding'
),
onb_events AS (
    SELECT update_id, migration_id, record_time, effective_at, event_id, event_index, choice, CASE WHEN choice = 'DsoRules_OnboardValidator' THEN 'validator' ELSE 'super_validator' END AS onboarding_type,
           CAST(json_extract(ev, '$.acting_parties') AS VARCHAR[]) AS acting_parties, CAST(json_extract(ev, '$.child_event_ids') AS VARCHAR[]) AS child_event_ids, CAST(json_extract_string(ev, '$.consuming') AS BOOLEAN) AS consuming, coalesce(json_extract_string(ev, '$.choice_argument.validator'), json_extract_string(ev, '$.choice_argument.newSvParty')) AS validator_party,
           coalesce(json_extract_string(ev, '$.choice_argument.validator'), json_extract_string(ev, '$.choice_argument.newSvName')) AS validator_name, json_extract_string(ev, '$.choice_argument.contactPoint') AS contact_point,
           json_extract_string(ev, '$.choice_argument.sponsor') AS sponsor, json_extract_string(ev, '$.choice_argument.version') AS version, json_extract_string(ev, '$.exercise_result.validatorLicense') AS validator_license,
           json_extract_string(ev, '$.choice_argument.newParticipantId') AS sv_participant_id, json_extract_string(ev, '$.choice_argument.newSvParty') AS sv_party, json_extract_string(ev, '$.choice_argument.newSvName') AS sv_name,
           CAST(json_extract_string(ev, '$.choice_argument.newSvRewardWeight') AS DECIMAL(38,10)) AS sv_reward_weight, json_extract_string(ev, '$.choice_argument.reason') AS sv_onboarding_reason,
           json_extract_string(ev, '$.exercise_result.onboardingConfirmed') AS sv_onboarding_confirmed, event_type, contract_id, json_extract_string(ev, '$.package_name') AS package_name, template_id, json_extract_string(ev, '$.interface_id') AS interface_id,
           md5(concat_ws('-', coalesce(CAST(event_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS fact_validator_onboarding_event_id, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM events WHERE choice IN ('DsoRules_OnboardValidator', 'DsoRules_ConfirmSvOnboarding')
),
expirations AS (
    SELECT update_id, migration_id, record_time, effective_at, event_id, event_index, choice, CASE WHEN choice = 'DsoRules_ExpireSvOnboardingRequest' THEN 'dso_initiated' ELSE 'contract_consumed' END AS expiration_type,
           CAST(json_extract(ev, '$.acting_parties') AS VARCHAR[]) AS acting_parties, CAST(json_extract(ev, '$.child_event_ids') AS VARCHAR[]) AS child_event_ids, CAST(json_extract_string(ev, '$.consuming') AS BOOLEAN) AS consuming, json_extract_string(ev, '$.choice_argument.cid') AS expired_request_cid, json_extract_string(ev, '$.choice_argument.sv') AS sv_party,
           coalesce(json_extract_string(ev, '$.choice_argument.cid'), contract_id) AS onboarding_request_contract_id, event_type, contract_id, json_extract_string(ev, '$.package_name') AS package_name, template_id, json_extract_string(ev, '$.interface_id') AS interface_id,
           md5(concat_ws('-', coalesce(CAST(event_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS fact_sv_onboarding_expiration_id, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM events WHERE choice IN ('DsoRules_ExpireSvOnboardingRequest', 'SvOnboardingRequest_Expire')
),
offboardings AS (
    SELECT update_id, migration_id, record_time, effective_at, event_id, event_index, choice, CAST(json_extract(ev, '$.acting_parties') AS VARCHAR[]) AS acting_parties, CAST(json_extract(ev, '$.child_event_ids') AS VARCHAR[]) AS child_event_ids, CAST(json_extract_string(ev, '$.consuming') AS BOOLEAN) AS consuming, json_extract_string(ev, '$.choice_argument.sv') AS offboarded_sv_party, json_extract_string(ev, '$.exercise_result.newDsoRules') AS new_dso_rules_contract_id,
           event_type, contract_id, json_extract_string(ev, '$.package_name') AS package_name, template_id, json_extract_string(ev, '$.interface_id') AS interface_id, md5(concat_ws('-', coalesce(CAST(event_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS fact_validator_offboarding_event_id, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM events WHERE choice = 'DsoRules_OffboardSv'
)
SELECT month, count(*) FILTER (WHERE k = 'request') AS n_requests, count(*) FILTER (WHERE k = 'super_validator') AS n_sv_confirmed,
       count(*) FILTER (WHERE k = 'validator') AS n_validators_onboarded, count(*) FILTER (WHERE k = 'expired') AS n_expired,
       count(*) FILTER (WHERE k = 'offboarded') AS n_offboarded
FROM (SELECT CAST(date_trunc('month', effective_at) AS DATE) AS month, 'request' AS k FROM onb_requests
      UNION ALL SELECT CAST(date_trunc('month', effective_at) AS DATE), onboarding_type FROM onb_events
      UNION ALL SELECT CAST(date_trunc('month', effective_at) AS DATE), 'expired' FROM expirations
      UNION ALL SELECT CAST(date_trunc('month', effective_at) AS DATE), 'offboarded' FROM offboardings)
GROUP BY month
