-- Expired onboarding requests.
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
expirations AS (
    SELECT update_id, migration_id, record_time, effective_at, event_id, event_index, choice, CASE WHEN choice = 'DsoRules_ExpireSvOnboardingRequest' THEN 'dso_initiated' ELSE 'contract_consumed' END AS expiration_type,
           CAST(json_extract(ev, '$.acting_parties') AS VARCHAR[]) AS acting_parties, CAST(json_extract(ev, '$.child_event_ids') AS VARCHAR[]) AS child_event_ids, CAST(json_extract_string(ev, '$.consuming') AS BOOLEAN) AS consuming, json_extract_string(ev, '$.choice_argument.cid') AS expired_request_cid, json_extract_string(ev, '$.choice_argument.sv') AS sv_party,
           coalesce(json_extract_string(ev, '$.choice_argument.cid'), contract_id) AS onboarding_request_contract_id, event_type, contract_id, json_extract_string(ev, '$.package_name') AS package_name, template_id, json_extract_string(ev, '$.interface_id') AS interface_id,
           md5(concat_ws('-', coalesce(CAST(event_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS fact_sv_onboarding_expiration_id, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM events WHERE choice IN ('DsoRules_ExpireSvOnboardingRequest', 'SvOnboardingRequest_Expire')
)
SELECT * FROM expirations
