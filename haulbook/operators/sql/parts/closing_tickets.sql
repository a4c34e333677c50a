-- Given `batch` and the merged `ledger`: the last staged row with a volume, per tank and day.
SELECT s.*, v.run_volume * s.match_count AS runs,
       close_numer / if(true_fractions, nullif(close_denom, 0), 4) AS part,
       12::DOUBLE * close_feet + close_inch + part AS height
FROM batch s JOIN ${run_volumes} v ON v.tank_id = s.tank_id AND v.record_date = s.volume_date
QUALIFY row_number() OVER (PARTITION BY s.tank_id, s.record_date ORDER BY record_order DESC) = 1
