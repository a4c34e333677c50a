-- Given `load_batch`: the ledger after both passes.
WITH ledger AS ${ledger_after_direct}, batch AS (FROM load_batch WHERE route = 'mapped')
FROM ${merged_ledger}
