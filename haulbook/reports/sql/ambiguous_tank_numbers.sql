WITH shared AS (
    SELECT tank_key, count(*) AS tank_count, list(tank_id ORDER BY tank_id) AS tank_ids
    FROM ${numbered_tanks}
    WHERE product_code = 2 AND tank_key <> ''
    GROUP BY tank_key
    HAVING count(*) > 1
), waiting AS (SELECT DISTINCT record_id, tank_key, net_barrels FROM ${direct_batch})
SELECT tank_key, tank_count, tank_ids, count(record_id) AS pending_tickets,
       coalesce(sum(net_barrels), 0) * (tank_count - 1) AS surplus_barrels
FROM shared LEFT JOIN waiting USING (tank_key)
GROUP BY tank_key, tank_count, tank_ids
