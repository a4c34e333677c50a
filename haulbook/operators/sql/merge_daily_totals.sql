WITH paired AS (
    SELECT *,
           CASE WHEN d.tank_id IS NULL THEN 'inserted'
                WHEN v.tank_id IS NULL THEN 'kept'
                WHEN data_source_code IN (0, 15, 17, 19) THEN 'updated'
                ELSE 'protected' END AS action,
           action IN ('inserted', 'updated') AS written
    FROM tank_daily d FULL JOIN ${daily_run_volume} v USING (tank_id, record_date)
)
SELECT tank_id, record_date, if(written, 17, data_source_code) AS data_source_code,
       beginning_oil, ending_oil, if(written, run_volume, total_runs_oil) AS total_runs_oil,
       if(written, ending_oil - beginning_oil + run_volume, production_oil) AS production_oil,
       action
FROM paired
