-- Next updates after a cursor.
WITH archive AS (
  SELECT json_extract_string(t.value, '$.update_id') AS update_id, CAST(json_extract_string(t.value, '$.migration_id') AS BIGINT) AS migration_id,
         max(CAST(replace(json_extract_string(t.value, '$.record_time'), 'Z', '') AS TIMESTAMP)) AS record_time
  FROM feed_pages p, json_each(CASE WHEN length(p.response) > 10 AND json_valid(p.response) THEN json_extract(p.response, '$.transactions') END) t
  GROUP BY 1, 2)
SELECT update_id, migration_id, record_time, row_number() OVER (ORDER BY migration_id, record_time, update_id) AS position
FROM archive
WHERE migration_id > 4 OR (migration_id = 4 AND record_time > TIMESTAMP '2025-11-25 00:00:00')
ORDER BY migration_id, record_time, update_id LIMIT 10000
