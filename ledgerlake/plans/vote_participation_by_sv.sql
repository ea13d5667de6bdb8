-- Ballots per super validator.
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
votes AS (
    SELECT a.update_id, a.migration_id, a.record_time, a.effective_at, a.event_id, a.event_index, a.choice,
           CASE WHEN a.choice = 'DsoRules_CastVote' THEN json_extract_string(a.ev, '$.choice_argument.requestCid') ELSE json_extract_string(a.ev, '$.exercise_result.voteRequest') END AS request_cid,
           CASE WHEN a.choice = 'DsoRules_CastVote' THEN json_extract_string(b.ev, '$.create_arguments.trackingCid') ELSE json_extract_string(a.ev, '$.exercise_result.voteRequest') END AS tracking_cid,
           CASE WHEN a.choice = 'DsoRules_CastVote' THEN json_extract_string(a.ev, '$.choice_argument.vote.sv') ELSE json_extract_string(b.ev, '$.create_arguments.votes[0][1].sv') END AS sv,
           CASE WHEN a.choice = 'DsoRules_CastVote' THEN CAST(json_extract_string(a.ev, '$.choice_argument.vote.accept') AS BOOLEAN) ELSE CAST(json_extract_string(b.ev, '$.create_arguments.votes[0][1].accept') AS BOOLEAN) END AS accept,
           CASE WHEN a.choice = 'DsoRules_CastVote' THEN CAST(replace(json_extract_string(a.ev, '$.choice_argument.vote.optCastAt'), 'Z', '') AS TIMESTAMP) ELSE CAST(replace(json_extract_string(b.ev, '$.create_arguments.votes[0][1].optCastAt'), 'Z', '') AS TIMESTAMP) END AS opt_cast_at,
           a.contract_id, json_extract_string(a.ev, '$.exercise_result.voteRequest') AS vote_request_cid, md5(concat_ws('-', coalesce(CAST(a.event_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS fact_vote_id, TIMESTAMP '2025-12-02 00:00:00' AS inserted_timestamp, TIMESTAMP '2025-12-02 00:00:00' AS modified_timestamp
    FROM events a
    LEFT JOIN events b ON b.update_id = a.update_id AND NOT b.is_root_event
         AND (json_extract(b.ev, '$.create_arguments.trackingCid') IS NOT NULL OR b.choice IN ('DsoRules_CastVote', 'DsoRules_RequestVote'))
    WHERE a.is_root_event AND a.choice IN ('DsoRules_CastVote', 'DsoRules_RequestVote')
)
SELECT sv, count(DISTINCT (migration_id, event_id)) AS n_ballots,
       count(DISTINCT (migration_id, event_id)) FILTER (WHERE accept) AS n_accept,
       count(DISTINCT (migration_id, event_id)) FILTER (WHERE NOT accept) AS n_reject,
       count(DISTINCT (migration_id, event_id)) FILTER (WHERE accept IS NULL) AS n_no_answer,
       count(DISTINCT (migration_id, event_id)) FILTER (WHERE choice = 'DsoRules_RequestVote') AS n_requests_opened
FROM votes WHERE sv IS NOT NULL GROUP BY sv
