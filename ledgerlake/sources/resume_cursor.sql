-- Cursor of the next ingest run.
SELECT strftime(coalesce(max(record_time), TIMESTAMP '2024-01-01 00:00:00') - INTERVAL 1 MINUTE, '%Y-%m-%dT%H:%M:%S.%fZ') AS cursor_record_time,
       coalesce(max(migration_id), 0) AS cursor_migration_id
FROM ledger_updates
