-- Both sides of every transfer output, with running totals per party.
WITH transfers AS ({fact_transfers}),
outputs AS (
    SELECT * FROM transfers
    QUALIFY row_number() OVER (PARTITION BY event_id, output_index ORDER BY migration_id DESC, update_id DESC) = 1
),
lines AS (
    SELECT sender AS party, effective_at, event_id, output_index, 'out' AS direction, receiver AS counterparty, -amount AS change
    FROM outputs WHERE sender IS DISTINCT FROM receiver
    UNION ALL
    SELECT receiver, effective_at, event_id, output_index, 'in', sender, amount FROM outputs WHERE sender IS DISTINCT FROM receiver
    UNION ALL
    SELECT sender, effective_at, event_id, output_index, 'self', receiver, 0 FROM outputs WHERE sender = receiver
)
SELECT party, effective_at, event_id, output_index, direction, counterparty, change,
       CAST(sum(change) OVER (PARTITION BY party ORDER BY effective_at, event_id, output_index) AS DECIMAL(38,10)) AS running_total
FROM lines WHERE party IS NOT NULL
