WITH levels AS (SELECT tank_id, record_date, top_total_inches AS height FROM tank_daily),
endings AS (
    SELECT *, coalesce(data_source_code IN (0, 15, 17, 19), false) AS restated,
           if(restated, coalesce(barrels, ending_oil), ending_oil) AS ending
    FROM tank_daily JOIN ${chart_volumes} USING (tank_id, record_date)
), beginnings AS (
    SELECT d.*, if(d.restated, coalesce(p.ending, d.beginning_oil), d.beginning_oil) AS beginning
    FROM endings d
    LEFT JOIN endings p ON p.tank_id = d.tank_id AND p.record_date = d.record_date - 1
)
SELECT tank_id, record_date, restated, beginning AS beginning_oil, ending AS ending_oil,
       total_runs_oil,
       if(restated, ending - beginning + total_runs_oil, production_oil) AS production_oil
FROM beginnings
