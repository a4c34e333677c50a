WITH batch AS ${mapped_batch}, ledger AS (SELECT *, 'kept' AS action FROM run_tickets)
FROM ${merged_ledger}
