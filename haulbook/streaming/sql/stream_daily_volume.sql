SELECT tank_id, record_date, count(*) FILTER (route = 'direct') AS direct_tickets,
       count(*) FILTER (route = 'mapped') AS mapped_tickets, sum(net_barrels) AS net_barrels
FROM ${whole_batch}
WHERE record_date IS NOT NULL
GROUP BY ALL
