-- Latest round and migration.
WITH r AS (SELECT fetched_at, TRY_CAST(json_extract_string(response, '$.data.round') AS BIGINT) AS v FROM status_polls
           WHERE endpoint = 'round-of-latest-data' AND coalesce(http_status, 200) < 400 AND json_valid(response)),
     m AS (SELECT fetched_at, TRY_CAST(json_extract_string(response, '$.data.sv.migration_id') AS BIGINT) AS v FROM status_polls
           WHERE endpoint = 'dso' AND coalesce(http_status, 200) < 400 AND json_valid(response))
SELECT (SELECT v FROM r WHERE v IS NOT NULL ORDER BY fetched_at DESC, v DESC LIMIT 1) AS latest_round,
       (SELECT fetched_at FROM r WHERE v IS NOT NULL ORDER BY fetched_at DESC, v DESC LIMIT 1) AS latest_round_fetched_at,
       (SELECT v FROM m WHERE v IS NOT NULL ORDER BY fetched_at DESC, v DESC LIMIT 1) AS current_migration_id,
       (SELECT fetched_at FROM m WHERE v IS NOT NULL ORDER BY fetched_at DESC, v DESC LIMIT 1) AS migration_fetched_at
