WITH load_batch AS ${whole_batch},
new_daily AS ${daily_after_load},
ledger AS ${ledger_after_load},
batch AS (FROM load_batch WHERE route = 'mapped')
SELECT tank_id, record_date, record_id, volume_date, match_count,
       CASE WHEN match_count = 1 THEN 'other_day' WHEN volume_date = record_date THEN 'multiplied'
            ELSE 'both' END AS cause,
       total_runs_oil AS booked_runs, run_volume AS ledger_runs
FROM new_daily
JOIN ${closing_tickets} USING (tank_id, record_date)
LEFT JOIN ${run_volumes} USING (tank_id, record_date)
WHERE set_by = 'mapped' AND (volume_date <> record_date OR match_count > 1)
