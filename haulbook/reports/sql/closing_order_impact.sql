WITH gauged AS (FROM ${direct_batch} JOIN ${gauge_volumes} USING (record_id, tank_id))
SELECT tank_id, record_date, count(*) AS tickets,
       last(record_id ORDER BY record_order) AS record_by_id,
       last(record_id ORDER BY ticket_ts, record_order) AS record_by_time,
       last(close_barrels ORDER BY record_order) AS barrels_by_id,
       last(close_barrels ORDER BY ticket_ts, record_order) AS barrels_by_time
FROM gauged
WHERE record_date IS NOT NULL
GROUP BY tank_id, record_date
HAVING record_by_id <> record_by_time
