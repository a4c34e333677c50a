WITH numbered AS ${numbered_tanks}, links AS (FROM ${tank_links} JOIN tanks USING (tank_id))
SELECT record_id,
       CASE
           WHEN coalesce(ticket_type, 4) = 4 THEN 'ticket_type'
           WHEN coalesce(rtrim(tank_number, ' '), '1') IN ('1', '2', '3') THEN 'refused_tank_number'
           WHEN NOT well_formed THEN 'malformed_number'
           WHEN rtrim(tank_number, ' ') <> ''
                AND tank_key IN (SELECT tank_key FROM numbered WHERE product_code = 2)
               THEN 'net_not_positive'
           WHEN rtrim(tank_number, ' ') <> '' AND tank_key IN (SELECT tank_key FROM numbered)
                OR EXISTS (FROM links WHERE links.lease = t.lease AND links.tank_key = t.tank_key)
               THEN 'not_oil_tank'
           ELSE 'no_match'
       END AS reason,
       submitter, lease_number, tank_number
FROM ${typed_tickets} t ANTI JOIN ${matched_tickets} USING (record_id)
WHERE record_status = 0
