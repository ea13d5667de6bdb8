-- Proposals with the latest ballot of each voter and the first result.
WITH requests AS ({vote_requests}), ballots AS ({votes_cast}), results AS ({vote_results}),
asked AS (
    SELECT * FROM requests WHERE vote_request_cid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vote_request_cid ORDER BY effective_at, migration_id DESC, update_id DESC) = 1
),
counted AS (
    SELECT * FROM ballots WHERE sv IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tracking_cid, sv ORDER BY effective_at DESC, event_id DESC) = 1
),
closed AS (
    SELECT coalesce(tracking_cid, request_cid) AS cid, outcome, completed_at FROM results
    QUALIFY row_number() OVER (PARTITION BY coalesce(tracking_cid, request_cid) ORDER BY completed_at) = 1
)
SELECT a.vote_request_cid, a.requester, a.action, a.dso_action, a.amulet_rules_action, a.effective_at AS requested_at,
       a.effective_at + to_microseconds(a.vote_timeout_microseconds) AS vote_before,
       (SELECT count(*) FROM counted c WHERE c.tracking_cid = a.vote_request_cid) AS n_voters,
       (SELECT count(*) FROM counted c WHERE c.tracking_cid = a.vote_request_cid AND accept) AS n_accept,
       (SELECT count(*) FROM counted c WHERE c.tracking_cid = a.vote_request_cid AND NOT accept) AS n_reject,
       r.outcome, r.completed_at AS closed_at,
       CASE WHEN r.cid IS NOT NULL THEN 'closed'
            WHEN a.effective_at + to_microseconds(a.vote_timeout_microseconds) < TIMESTAMP '2025-12-01' THEN 'overdue' ELSE 'open' END AS status,
       date_diff('day', a.effective_at, coalesce(r.completed_at, TIMESTAMP '2025-12-01')) AS days_open
FROM asked a LEFT JOIN closed r ON r.cid = a.vote_request_cid
