WITH versions AS (
    SELECT *, lower(rtrim(ticket_number, ' ')) AS ticket
    FROM ${typed_tickets}
    WHERE ticket_type <> 4 AND ticket_ts IS NOT NULL AND lease <> ''
      AND rtrim(tank_number, ' ') <> '' AND rtrim(ticket_number, ' ') <> ''
), gaps AS (
    SELECT *, ticket_date - lag(ticket_date) OVER (
               PARTITION BY lease, tank_key, ticket ORDER BY ticket_date) AS gap
    FROM versions
), hauls AS (
    SELECT *, count(*) FILTER (gap > 2) OVER (
               PARTITION BY lease, tank_key, ticket ORDER BY ticket_date) AS haul
    FROM gaps
)
SELECT record_id, lease, tank_key, ticket, ticket_ts, net_barrels,
       count(*) OVER one_haul AS versions,
       count(DISTINCT [net_barrels]) OVER one_haul > 1 AS corrected
FROM hauls
WINDOW one_haul AS (PARTITION BY lease, tank_key, ticket, haul)
QUALIFY row_number() OVER (one_haul ORDER BY received_ts DESC NULLS LAST, record_id DESC) = 1
