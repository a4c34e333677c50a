WITH steps AS (
    SELECT record_id, lease, tank_key, lag(record_id) OVER in_turn AS previous_record_id,
           lag(close_meter) OVER in_turn AS previous_close, open_meter
    FROM ${current_hauls}
    WHERE open_meter > 0 AND close_meter > 0
    WINDOW in_turn AS (PARTITION BY lease, tank_key ORDER BY open_ts, record_id)
)
SELECT *, open_meter - previous_close AS gap_barrels,
       if(gap_barrels > 0, 'unticketed_flow', 'set_back') AS issue
FROM steps
WHERE abs(gap_barrels) > 0.005
