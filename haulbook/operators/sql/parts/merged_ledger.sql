-- Given `batch` and `ledger`, which has an action column: the ledger after one merge.
WITH numbered_ledger AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ledger),
pairs AS ${ledger_pairs},
winners AS (
    SELECT row_id, arg_max(record_id, record_order) AS record_id
    FROM pairs WHERE updates GROUP BY ALL
),
as_written AS (SELECT * REPLACE (true AS true_fractions) FROM batch),
new_values AS (WITH batch AS (FROM as_written) FROM ${booked_rows})
SELECT * EXCLUDE (row_id) FROM numbered_ledger ANTI JOIN winners USING (row_id)
UNION ALL
SELECT n.* EXCLUDE (record_id) REPLACE (
           t.ticket_number AS ticket_number, t.record_date AS record_date,
           t.ticket_date AS ticket_date, t.actual_estimated_flag AS actual_estimated_flag,
           t.use_hauler_barrels_flag AS use_hauler_barrels_flag, t.delete_flag AS delete_flag
       ),
       if(t.action = 'inserted', 'inserted', 'updated')
FROM numbered_ledger t
JOIN winners w USING (row_id)
JOIN new_values n ON n.record_id = w.record_id AND n.tank_id = t.tank_id
UNION ALL
SELECT * EXCLUDE (record_id), 'inserted'
FROM ${booked_rows} ANTI JOIN pairs USING (record_id, tank_id)
