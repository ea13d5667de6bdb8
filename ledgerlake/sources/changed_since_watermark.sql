-- Raw rows to reprocess after a watermark.
SELECT * FROM ledger_updates
WHERE inserted_timestamp >= (SELECT CASE WHEN count(*) > 0 THEN TIMESTAMP '2025-11-01 00:00:00' END FROM ledger_updates WHERE inserted_timestamp < TIMESTAMP '2025-11-01 00:00:00') - INTERVAL 5 MINUTE
   OR NOT EXISTS (SELECT 1 FROM ledger_updates WHERE inserted_timestamp < TIMESTAMP '2025-11-01 00:00:00')
