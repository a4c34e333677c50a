WITH load_batch AS ${whole_batch},
ledgers AS (
    SELECT 'direct' AS route, * FROM ${ledger_after_direct}
    UNION ALL SELECT 'mapped', * FROM ${ledger_after_load}
), judged AS (
    SELECT record_id, s.tank_id, route, s.record_date, net_barrels,
           CASE WHEN s.record_date IS NULL THEN 'no_date'
                WHEN d.tank_id IS NULL THEN 'no_daily_row'
                WHEN coalesce(d.data_source_code NOT IN (0, 15, 17, 19), true) THEN 'protected'
                WHEN NOT EXISTS (
                    FROM ledgers l
                    WHERE l.route = s.route AND l.tank_id = s.tank_id
                      AND l.record_date = s.volume_date AND l.delete_flag <> 1
                ) THEN 'no_volume' END AS reason
    FROM load_batch s LEFT JOIN tank_daily d USING (tank_id, record_date)
)
FROM judged WHERE reason IS NOT NULL
