-- Given `load_batch`: the ledger after the first pass.
WITH batch AS (FROM load_batch WHERE route = 'direct'),
ledger AS (SELECT *, 'kept' AS action FROM run_tickets)
FROM ${merged_ledger}
