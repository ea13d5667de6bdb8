-- Late arrivals per record day.
SELECT CAST(record_time AS DATE) AS record_day, count(*) AS n_updates,
       count(*) FILTER (WHERE first_load - record_time > INTERVAL 24 HOUR) AS n_late_24h,
       max(epoch_us(first_load) - epoch_us(record_time)) / 3600000000.0 AS max_delay_hours
FROM (SELECT update_id, migration_id, min(record_time) AS record_time, min(inserted_timestamp) AS first_load FROM ledger_updates GROUP BY 1, 2)
GROUP BY 1
