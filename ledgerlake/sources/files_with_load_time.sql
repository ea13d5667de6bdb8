-- Pages with registration time.
SELECT p.page_id, p.file_name, CAST(regexp_extract(p.file_name, 'date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS partition_key, r._inserted_timestamp
FROM feed_pages p JOIN landed_files r ON p.file_name = r.file_name
  AND regexp_extract(p.file_name, 'date=(\d{4}-\d{2}-\d{2})', 1) = regexp_extract(r.file_name, 'date=(\d{4}-\d{2}-\d{2})', 1)
