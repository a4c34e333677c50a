WITH load_batch AS ${whole_batch},
volumes AS (
    (WITH ledger AS ${ledger_after_direct} SELECT 'direct' AS route, * FROM ${run_volumes})
    UNION ALL
    (WITH ledger AS ${ledger_after_load} SELECT 'mapped', * FROM ${run_volumes})
)
SELECT record_id, s.tank_id, s.record_date, s.route, volume_date, match_count,
       run_volume * match_count AS run_volume
FROM load_batch s
JOIN volumes v ON v.route = s.route AND v.tank_id = s.tank_id AND v.record_date = s.volume_date
