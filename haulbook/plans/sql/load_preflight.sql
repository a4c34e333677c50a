WITH load_batch AS ${whole_batch},
pairs AS (
    (WITH batch AS (FROM load_batch WHERE route = 'direct'),
     numbered_ledger AS (SELECT *, row_number() OVER () AS row_id FROM run_tickets)
     FROM ${ledger_pairs})
    UNION ALL
    (WITH numbered_ledger AS (SELECT *, row_number() OVER () AS row_id FROM ${ledger_after_direct}),
     batch AS (FROM load_batch WHERE route = 'mapped')
     FROM ${ledger_pairs})
),
wanted AS (
    SELECT record_id, tank_id, count(*) OVER (PARTITION BY route, row_id) AS rivals
    FROM pairs WHERE updates
)
SELECT record_id, tank_id, 'double_update' AS problem, route
FROM wanted JOIN load_batch USING (record_id, tank_id) WHERE rivals > 1
UNION
SELECT record_id, tank_id, 'zero_denominator', route
FROM wanted JOIN load_batch USING (record_id, tank_id) WHERE 0 IN (open_denom, close_denom)
UNION
SELECT record_id, NULL, 'malformed_number', NULL FROM ${quarantine_bad_numbers}
