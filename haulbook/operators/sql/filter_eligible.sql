SELECT record_id, lease, tank_key, net_barrels,
       coalesce(rtrim(tank_number, ' ') <> '' AND net_barrels > 0, false) AS suits_direct_route
FROM ${typed_tickets}
WHERE record_status = 0 AND ticket_type <> 4 AND well_formed
  AND rtrim(tank_number, ' ') NOT IN ('1', '2', '3')
