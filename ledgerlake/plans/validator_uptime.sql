-- Days with reports and the longest silence of each validator, from a list of all its days.
WITH activity AS ({validator_activity}),
days AS (SELECT DISTINCT validator_party, CAST(effective_at AS DATE) AS day FROM activity WHERE validator_party IS NOT NULL),
spans AS (SELECT validator_party, min(day) AS first_day, max(day) AS last_day, count(*) AS n_active_days,
                 (SELECT max(CAST(effective_at AS DATE)) FROM activity) AS last_feed_day
          FROM days GROUP BY validator_party),
silent AS (
    SELECT validator_party, CAST(c.day AS DATE) AS day,
           CAST(c.day AS DATE) - CAST(row_number() OVER (PARTITION BY validator_party ORDER BY c.day) AS INTEGER) AS run
    FROM spans s, unnest(generate_series(first_day, last_feed_day, INTERVAL 1 DAY)) c(day)
    WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.validator_party = s.validator_party AND d.day = CAST(c.day AS DATE))
),
outages AS (SELECT validator_party, count(*) AS length, min(day) AS start FROM silent GROUP BY validator_party, run),
longest AS (SELECT * FROM outages QUALIFY row_number() OVER (PARTITION BY validator_party ORDER BY length DESC, start DESC) = 1)
SELECT validator_party, first_day, last_day, CAST(last_feed_day - first_day + 1 AS BIGINT) AS n_days, n_active_days,
       n_active_days / (last_feed_day - first_day + 1) AS uptime,
       coalesce(length, 0) AS longest_outage_days, start AS longest_outage_start
FROM spans LEFT JOIN longest USING (validator_party)
