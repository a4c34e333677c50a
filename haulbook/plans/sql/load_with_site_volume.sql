WITH days AS (
    SELECT *, top_total_inches * barrels_per_inch AS by_rule
    FROM ${load_tickets_daily} LEFT JOIN ${fit_tank_factor} USING (tank_id)
)
SELECT tank_id, record_date, beginning_oil, if(set_by IS NULL, ending_oil, by_rule) AS ending_oil,
       total_runs_oil,
       if(set_by IS NULL, production_oil, by_rule - beginning_oil + total_runs_oil) AS production_oil,
       set_by
FROM days
