WITH levels AS (
    SELECT *, 12::DOUBLE * close_feet + close_inch + close_numer / 4 AS height,
           count(*) OVER (PARTITION BY tank_id) AS readings
    FROM ${whole_batch}
    WHERE ticket_ts <= run_time AND height IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tank_id ORDER BY ticket_ts DESC, record_order DESC) = 1
)
SELECT tank_id, record_id, ticket_ts, seal_on, levels.height AS close_height,
       barrels AS close_barrels, readings
FROM levels JOIN ${chart_volumes} USING (tank_id)
