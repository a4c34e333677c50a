WITH inserted AS (FROM ${load_tickets_ledger} WHERE action = 'inserted'),
unmatchable AS (
    SELECT *, count(*) AS copies FROM inserted
    WHERE coalesce(rtrim(ticket_number, ' '), '') = '' OR record_date IS NULL
    GROUP BY ALL HAVING copies > 1
)
SELECT *, total_net - largest_net AS surplus_barrels
FROM (
    FROM (WITH run_tickets AS (FROM inserted) FROM ${ledger_duplicate_groups})
    UNION ALL
    SELECT tank_id, lower(rtrim(ticket_number, ' ')), record_date, record_date, copies,
           copies * net_barrels, net_barrels
    FROM unmatchable
)
