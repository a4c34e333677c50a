SELECT tank_id, a.record_date, record_id, a.route,
       12::DOUBLE * close_feet + close_inch + close_numer / 4 AS close_height, run_volume
FROM ${attach_run_volume} a JOIN ${whole_batch} USING (record_id, tank_id)
QUALIFY row_number() OVER (
    PARTITION BY tank_id, a.record_date ORDER BY a.route DESC, record_order DESC) = 1
