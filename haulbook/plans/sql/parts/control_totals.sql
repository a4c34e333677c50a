-- Given `load_batch`, `new_ledger`, `new_daily` and `new_seals`: the totals per tank.
SELECT tank_id,
       (SELECT count(*) FROM load_batch b WHERE b.tank_id = t.tank_id) AS tickets_loaded,
       (SELECT count(*) FROM new_ledger l WHERE l.tank_id = t.tank_id) AS ledger_rows,
       (SELECT sum(net_barrels) FROM new_ledger l WHERE l.tank_id = t.tank_id AND delete_flag <> 1)
           AS live_net_barrels,
       (SELECT sum(close_total_inches) FROM new_ledger l
        WHERE l.tank_id = t.tank_id AND delete_flag <> 1) AS live_close_inches,
       (SELECT sum(production_oil) FROM new_daily d WHERE d.tank_id = t.tank_id) AS production_oil,
       (SELECT count(*) FROM new_seals WHERE object_type = 3 AND object_id = t.tank_id)
           AS seal_rows,
       (SELECT count(*) FROM new_seals
        WHERE object_type = 3 AND object_id = t.tank_id AND on_flag = 2) AS seals_retired
FROM tanks t
