-- Updates delivered more than once.
SELECT update_id, migration_id, count(*) AS n_deliveries, count(DISTINCT update_json) AS n_payloads, count(DISTINCT _invocation_id) AS n_runs,
       min(inserted_timestamp) AS first_inserted, max(inserted_timestamp) AS last_inserted
FROM ledger_updates GROUP BY 1, 2 HAVING count(*) > 1
