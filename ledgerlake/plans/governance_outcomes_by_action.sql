-- Closed votes per action and outcome.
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
vote_results AS (
    SELECT update_id, migration_id, record_time, effective_at, event_id, event_index, choice, CAST(json_extract(ev, '$.acting_parties') AS VARCHAR[]) AS acting_parties, json_extract_string(ev, '$.choice_argument.requestCid') AS request_cid,
           json_extract_string(ev, '$.choice_argument.amuletRulesCid') AS amulet_rules_cid, json_extract_string(ev, '$.choice_argument.sv') AS closing_sv, json_extract_string(ev, '$.exercise_result.outcome.tag') AS outcome,
           CAST(replace(json_extract_string(ev, '$.exercise_result.outcome.value.effectiveAt'), 'Z', '') AS TIMESTAMP) AS outcome_effective_at, CAST(replace(json_extract_string(ev, '$.exercise_result.completedAt'), 'Z', '') AS TIMESTAMP) AS completed_at,
           coalesce((SELECT list(json_extract_string(v.value, '$[0]') ORDER BY CAST(v.key AS INT)) FROM json_each(json_extract(ev, '$.exercise_result.request.votes')) v
                     WHERE json_extract_string(v.value, '$[1].accept') = 'true'), []) AS accepted_svs,
           coalesce((SELECT list(json_extract_string(v.value, '$[0]') ORDER BY CAST(v.key AS INT)) FROM json_each(json_extract(ev, '$.exercise_result.request.votes')) v
                     WHERE json_extract_string(v.value, '$[1].accept') = 'false'), []) AS rejected_svs,
           CAST(json_extract(ev, '$.exercise_result.abstainingSvs') AS VARCHAR[]) AS abstaining_svs, CAST(json_extract(ev, '$.exercise_result.offboardedVoters') AS VARCHAR[]) AS offboarded_voters,
           json_extract_string(ev, '$.exercise_result.request.trackingCid') AS tracking_cid, json_extract_string(ev, '$.exercise_result.request.requester') AS requester,
           CAST(replace(json_extract_string(ev, '$.exercise_result.request.targetEffectiveAt'), 'Z', '') AS TIMESTAMP) AS target_effective_at, CAST(replace(json_extract_string(ev, '$.exercise_result.request.voteBefore'), 'Z', '') AS TIMESTAMP) AS vote_before,
           json_extract_string(ev, '$.exercise_result.request.action.tag') AS action, json_extract_string(ev, '$.exercise_result.request.action.value.dsoAction.tag') AS dso_action, json_extract_string(ev, '$.exercise_result.request.action.value.amuletRulesAction.tag') AS amulet_rules_action, json_extract_string(ev, '$.exercise_result.request.reason.body') AS reason_body, json_extract_string(ev, '$.exercise_result.request.reason.url') AS reason_url,
           CAST(CASE WHEN json_type(json_extract(ev, '$.exercise_result.request.votes')) = 'ARRAY' THEN json_array_length(json_extract(ev, '$.exercise_result.request.votes')) END AS BIGINT) AS total_votes_cast,
           CAST(CASE WHEN json_type(json_extract(ev, '$.exercise_result.abstainingSvs')) = 'ARRAY' THEN json_array_length(json_extract(ev, '$.exercise_result.abstainingSvs')) END AS BIGINT) AS abstaining_count,
           CAST(CASE WHEN json_type(json_extract(ev, '$.exercise_result.offboardedVoters')) = 'ARRAY' THEN json_array_length(json_extract(ev, '$.exercise_result.offboardedVoters')) END AS BIGINT) AS offboarded_count,
           CAST(coalesce((SELECT count(*) FROM json_each(json_extract(ev, '$.exercise_result.request.votes')) v WHERE json_extract_string(v.value, '$[1].accept') = 'true'), 0) AS BIGINT) AS accept_votes,
           CAST(coalesce((SELECT count(*) FROM json_each(json_extract(ev, '$.exercise_result.request.votes')) v WHERE json_extract_string(v.value, '$[1].accept') = 'false'), 0) AS BIGINT) AS reject_votes,
           contract_id, md5(concat_ws('-', coalesce(CAST(event_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS fact_vote_result_id, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM events WHERE choice = 'DsoRules_CloseVoteRequest'
)
SELECT action, dso_action, amulet_rules_action, outcome, count(*) AS n_closed, avg(accept_votes) AS avg_accept_votes,
       avg(reject_votes) AS avg_reject_votes, count(*) FILTER (WHERE coalesce(total_votes_cast, 0) = 0) AS n_without_votes
FROM vote_results GROUP BY ALL
