WITH timed AS (
    SELECT * REPLACE (
        CASE WHEN received_ts < TIMESTAMP '2024-05-10' THEN TIMESTAMP '2024-05-10'
             WHEN received_ts < TIMESTAMP '2024-05-20' THEN TIMESTAMP '2024-05-20'
             ELSE run_time END AS run_time
    )
    FROM ${whole_batch}
),
run_1 AS (FROM timed WHERE run_time = TIMESTAMP '2024-05-10'),
run_2 AS (FROM timed WHERE run_time = TIMESTAMP '2024-05-20'),
run_3 AS (FROM timed WHERE run_time > TIMESTAMP '2024-05-20'),
ledger_1 AS (WITH load_batch AS (FROM run_1) SELECT * EXCLUDE (action) FROM ${ledger_after_load}),
ledger_2 AS (
    WITH load_batch AS (FROM run_2), run_tickets AS (FROM ledger_1)
    SELECT * EXCLUDE (action) FROM ${ledger_after_load}
),
new_ledger AS (
    WITH load_batch AS (FROM run_3), run_tickets AS (FROM ledger_2) FROM ${ledger_after_load}
),
daily_1 AS (WITH load_batch AS (FROM run_1) SELECT * EXCLUDE (set_by) FROM ${daily_after_load}),
daily_2 AS (
    WITH load_batch AS (FROM run_2), run_tickets AS (FROM ledger_1), tank_daily AS (FROM daily_1)
    SELECT * EXCLUDE (set_by) FROM ${daily_after_load}
),
new_daily AS (
    WITH load_batch AS (FROM run_3), run_tickets AS (FROM ledger_2), tank_daily AS (FROM daily_2)
    FROM ${daily_after_load}
),
seals_1 AS (WITH load_batch AS (FROM run_1) FROM ${seals_after_load}),
seals_2 AS (WITH load_batch AS (FROM run_2), seals AS (FROM seals_1) FROM ${seals_after_load}),
new_seals AS (WITH load_batch AS (FROM run_3), seals AS (FROM seals_2) FROM ${seals_after_load}),
load_batch AS (FROM timed)
FROM ${control_totals}
