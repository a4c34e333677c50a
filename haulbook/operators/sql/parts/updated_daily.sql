-- Given `batch`, the merged `ledger` and `daily`, which has a set_by column: the new daily table.
WITH levels AS (
    SELECT * FROM ${closing_tickets}
    SEMI JOIN (FROM daily WHERE data_source_code IN (0, 15, 17, 19)) USING (tank_id, record_date)
)
SELECT * FROM daily ANTI JOIN levels USING (tank_id, record_date)
UNION ALL
SELECT d.* REPLACE (
           17 AS data_source_code, v.barrels AS ending_oil, c.runs AS total_runs_oil,
           v.barrels - d.beginning_oil + c.runs AS production_oil,
           d.beginning_water AS ending_water, d.total_runs_water AS production_water,
           c.close_feet AS top_feet, c.close_inch AS top_inch,
           4 * c.part AS top_quarter, c.height AS top_total_inches,
           0 AS bottom_feet, 0 AS bottom_inch, 0 AS bottom_quarter, 0 AS bottom_total_inches,
           60 AS ambient_temperature, 2 AS background_task_flag, 2 AS calculation_status_flag,
           c.run_time::DATE AS user_date_stamp,
           strftime(c.run_time, '%H:%M:%S.%g') AS user_time_stamp, 16 AS user_id, c.route AS set_by
       )
FROM daily d
JOIN levels c USING (tank_id, record_date)
JOIN ${chart_volumes} v USING (tank_id, record_date)
