SELECT record_id, if(route IS NULL, record_status, 1) AS record_status, route,
       coalesce(tank_count, 0) AS tank_count
FROM inbox
LEFT JOIN (SELECT record_id, route, count(*) AS tank_count FROM ${whole_batch} GROUP BY ALL)
    USING (record_id)
