SELECT tank_id, record_date,
       s.total_runs_oil AS standard_total_runs_oil, s.production_oil AS standard_production_oil,
       c.total_runs_oil AS corrected_total_runs_oil, c.production_oil AS corrected_production_oil
FROM ${load_tickets_daily} s
JOIN (WITH load_batch AS ${corrected_batch} FROM ${daily_after_load}) c USING (tank_id, record_date)
WHERE abs(s.total_runs_oil - c.total_runs_oil) > 0.005
   OR abs(s.production_oil - c.production_oil) > 0.005
   OR (s.total_runs_oil IS NULL) <> (c.total_runs_oil IS NULL)
   OR (s.production_oil IS NULL) <> (c.production_oil IS NULL)
