SELECT record_id, tank_id, record_date,
       row_number() OVER (PARTITION BY tank_id ORDER BY record_order) AS position,
       record_date IS NOT NULL
           AND record_order = max(record_order) OVER (PARTITION BY tank_id, record_date)
           AS last_of_day
FROM ${direct_batch}
