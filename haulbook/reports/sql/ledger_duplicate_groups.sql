WITH booked AS (
    SELECT tank_id, lower(rtrim(ticket_number, ' ')) AS ticket, record_date, net_barrels
    FROM run_tickets
    WHERE delete_flag <> 1 AND tank_id IS NOT NULL AND record_date IS NOT NULL AND ticket <> ''
), gaps AS (
    SELECT *, record_date - lag(record_date) OVER (
               PARTITION BY tank_id, ticket ORDER BY record_date) AS gap
    FROM booked
), grouped AS (
    SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY tank_id, ticket ORDER BY record_date)
                  AS spell
    FROM gaps
)
SELECT tank_id, ticket, min(record_date) AS first_date, max(record_date) AS last_date,
       count(*) AS row_count, sum(net_barrels) AS total_net, max(net_barrels) AS largest_net
FROM grouped
GROUP BY tank_id, ticket, spell
HAVING count(*) > 1
