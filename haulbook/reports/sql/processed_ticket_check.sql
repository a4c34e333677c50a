WITH processed AS (SELECT * REPLACE (0 AS record_status) FROM (FROM inbox WHERE record_status = 1)),
batch AS (WITH inbox AS (FROM processed) FROM ${whole_batch}),
numbered_ledger AS (SELECT *, 0 AS row_id FROM run_tickets)
SELECT record_id, tank_id, record_date, count(row_id) AS ledger_rows,
       CASE WHEN count(row_id) = 0 THEN 'missing'
            WHEN bool_or(ledger_net IS NOT DISTINCT FROM net_barrels) THEN 'booked'
            ELSE 'net_differs' END AS outcome
FROM batch LEFT JOIN ${ledger_pairs} USING (record_id, tank_id)
GROUP BY record_id, tank_id, record_date
UNION ALL
SELECT record_id, NULL, NULL, 0, 'not_staged' FROM processed ANTI JOIN batch USING (record_id)
