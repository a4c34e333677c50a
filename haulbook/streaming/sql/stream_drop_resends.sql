WITH copies AS (
    SELECT * EXCLUDE (record_id, record_status, received_ts),
           first(record_id ORDER BY received_ts NULLS LAST, record_id) AS first_id,
           min(received_ts) AS first_received_ts, count(*) AS copies,
           max(received_ts) AS last_received_ts
    FROM inbox
    GROUP BY ALL
)
SELECT first_id AS record_id, ticket_number, tank_number, first_received_ts AS received_ts, copies,
       last_received_ts
FROM copies
