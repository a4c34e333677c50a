WITH batch AS ${direct_batch}, numbered_ledger AS (SELECT *, 0 AS row_id FROM run_tickets)
SELECT record_id, tank_id, ledger_date, ledger_net,
       (ledger_date - record_date)::INTEGER AS day_offset, updates AS net_differs
FROM batch LEFT JOIN ${ledger_pairs} USING (record_id, tank_id)
