SELECT tank_id, record_date, run_volume AS ledger_runs, total_runs_oil AS daily_runs,
       CASE WHEN d.tank_id IS NULL THEN 'no_daily_row' WHEN v.tank_id IS NULL THEN 'no_tickets'
            ELSE 'differs' END AS issue,
       coalesce(data_source_code IN (0, 15, 17, 19), false) AS writable
FROM tank_daily d FULL JOIN ${daily_run_volume} v USING (tank_id, record_date)
WHERE abs(coalesce(run_volume, 0) - coalesce(total_runs_oil, 0)) > 0.005
