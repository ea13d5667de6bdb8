-- Unlabelled parties that send to one exchange only, found by looking at each party's counterparties.
WITH all_transfers AS ({fact_transfers}),
labels AS ({dim_labels}),
transfers AS (
    SELECT * FROM (
        SELECT * FROM all_transfers
        QUALIFY row_number() OVER (PARTITION BY event_id, output_index ORDER BY migration_id DESC, update_id DESC) = 1
    ) WHERE amount > 0 AND sender <> receiver
),
exchanges AS (SELECT address, min(label) AS name FROM labels WHERE label_type = 'cex' GROUP BY address),
sent AS (
    SELECT t.sender AS party, min(x.name) AS exchange_name, sum(t.amount) AS forwarded, min(t.effective_at) AS first_at, max(t.effective_at) AS last_at
    FROM transfers t LEFT JOIN exchanges x ON t.receiver = x.address
    GROUP BY t.sender
    HAVING bool_and(x.address IS NOT NULL) AND count(DISTINCT coalesce('name ' || x.name, 'none')) = 1
),
received AS (SELECT receiver AS party, count(DISTINCT sender) AS n_depositors, sum(amount) AS amount FROM transfers GROUP BY receiver)
SELECT s.party, s.exchange_name, r.n_depositors, CAST(r.amount AS DECIMAL(38,10)) AS received_amount,
       CAST(s.forwarded AS DECIMAL(38,10)) AS forwarded_amount, s.first_at AS first_forwarded_at, s.last_at AS last_forwarded_at
FROM sent s JOIN received r USING (party)
WHERE s.party NOT IN (SELECT address FROM labels)
