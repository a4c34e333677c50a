WITH gaps AS (
    SELECT lease, open_ts, net_barrels,
           open_ts - lag(open_ts) OVER (PARTITION BY lease ORDER BY open_ts) AS gap
    FROM ${typed_tickets}
    WHERE open_ts IS NOT NULL AND lease <> '' AND ticket_type <> 4
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 2 HOUR) OVER (PARTITION BY lease ORDER BY open_ts)
                  AS spell
    FROM gaps
)
SELECT lease, min(open_ts) AS first_open, max(open_ts) AS last_open, count(*) AS tickets,
       sum(net_barrels) AS net_barrels
FROM numbered
GROUP BY lease, spell
