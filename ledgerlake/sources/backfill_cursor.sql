-- Cursor of a one-day backfill.
SELECT CASE WHEN max(record_time) IS NOT NULL THEN strftime(greatest(max(record_time), TIMESTAMP '2025-11-05 00:00:00'), '%Y-%m-%dT%H:%M:%S.%fZ') END AS cursor_record_time,
       max(migration_id) AS cursor_migration_id
FROM ledger_updates WHERE CAST(record_time AS DATE) = DATE '2025-11-05'
