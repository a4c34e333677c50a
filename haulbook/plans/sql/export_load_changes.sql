WITH load_batch AS ${whole_batch}
(WITH old_rows AS (FROM inbox), new_rows AS ${mark_processed}
 SELECT 'inbox' AS table_name, * FROM ${change_counts})
UNION ALL
(WITH old_rows AS (FROM run_tickets),
 new_rows AS (SELECT * EXCLUDE (action) FROM ${ledger_after_load})
 SELECT 'run_tickets', * FROM ${change_counts})
UNION ALL
(WITH old_rows AS (FROM tank_daily),
 new_rows AS (SELECT * EXCLUDE (set_by) FROM ${daily_after_load})
 SELECT 'tank_daily', * FROM ${change_counts})
UNION ALL
(WITH old_rows AS (FROM seals), new_rows AS ${seals_after_load}
 SELECT 'seals', * FROM ${change_counts})
