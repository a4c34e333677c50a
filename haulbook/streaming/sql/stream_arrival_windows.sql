WITH placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, received_ts) - to_hours(unnest([0, 6, 12, 18]))
                  AS window_start
    FROM ${typed_tickets}
    WHERE received_ts IS NOT NULL
)
SELECT sender, window_start, count(*) AS tickets,
       count(*) FILTER (received_ts > ticket_ts + INTERVAL 48 HOUR) AS late_tickets,
       count(*) FILTER (NOT well_formed) AS malformed_tickets
FROM placed
GROUP BY ALL
