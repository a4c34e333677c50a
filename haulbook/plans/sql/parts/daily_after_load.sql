-- Given `load_batch`: the daily table after both passes, each with the ledger of its own merge.
WITH after_direct AS (
    WITH ledger AS ${ledger_after_direct}, batch AS (FROM load_batch WHERE route = 'direct'),
    daily AS (SELECT *, NULL::VARCHAR AS set_by FROM tank_daily)
    FROM ${updated_daily}
),
ledger AS ${ledger_after_load},
batch AS (FROM load_batch WHERE route = 'mapped'),
daily AS (FROM after_direct)
FROM ${updated_daily}
