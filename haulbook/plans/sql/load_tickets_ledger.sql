WITH load_batch AS ${whole_batch} FROM ${ledger_after_load}
