WITH routes AS (
    SELECT record_id, net_barrels,
           list(tank_id ORDER BY tank_id) FILTER (route = 'direct') AS direct_tanks,
           list(tank_id ORDER BY tank_id) FILTER (route = 'mapped') AS mapped_tanks
    FROM ${matched_tickets}
    GROUP BY record_id, net_barrels
)
SELECT record_id, direct_tanks, mapped_tanks,
       len(list_intersect(direct_tanks, mapped_tanks))::INTEGER AS shared_tanks, net_barrels
FROM routes
WHERE direct_tanks <> mapped_tanks
