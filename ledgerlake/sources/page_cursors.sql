-- Newest record time and migration per page.
SELECT p.page_id,
       (SELECT max(CAST(replace(json_extract_string(t.value, '$.record_time'), 'Z', '') AS TIMESTAMP))
          FROM json_each(CASE WHEN length(p.response) > 10 AND json_valid(p.response) THEN json_extract(p.response, '$.transactions') END) t) AS max_record_time,
       (SELECT max(CAST(json_extract_string(t.value, '$.migration_id') AS BIGINT))
          FROM json_each(CASE WHEN length(p.response) > 10 AND json_valid(p.response) THEN json_extract(p.response, '$.transactions') END) t) AS max_migration_id
FROM feed_pages p
