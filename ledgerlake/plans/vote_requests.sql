-- Governance vote requests.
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
vote_requests AS (
    SELECT update_id, migration_id, record_time, effective_at, event_id, event_index, choice, CAST(json_extract(ev, '$.acting_parties') AS VARCHAR[]) AS acting_parties, json_extract_string(ev, '$.choice_argument.requester') AS requester,
           CAST(replace(json_extract_string(ev, '$.choice_argument.targetEffectiveAt'), 'Z', '') AS TIMESTAMP) AS target_effective_at, CAST(json_extract_string(ev, '$.choice_argument.voteRequestTimeout.microseconds') AS BIGINT) AS vote_timeout_microseconds,
           json_extract_string(ev, '$.choice_argument.action.tag') AS action, json_extract_string(ev, '$.choice_argument.action.value.dsoAction.tag') AS dso_action, json_extract_string(ev, '$.choice_argument.action.value.amuletRulesAction.tag') AS amulet_rules_action, json_extract_string(ev, '$.choice_argument.reason.body') AS reason_body, json_extract_string(ev, '$.choice_argument.reason.url') AS reason_url, json_extract_string(ev, '$.exercise_result.voteRequest') AS vote_request_cid,
           contract_id, md5(concat_ws('-', coalesce(CAST(event_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS fact_vote_request_id, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM events WHERE choice = 'DsoRules_RequestVote'
)
SELECT * FROM vote_requests
