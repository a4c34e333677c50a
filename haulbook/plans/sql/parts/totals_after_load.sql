-- Given `load_batch`: the control totals of loading it.
WITH new_ledger AS ${ledger_after_load}, new_daily AS ${daily_after_load},
new_seals AS ${seals_after_load}
FROM ${control_totals}
