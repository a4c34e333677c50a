WITH load_batch AS ${direct_batch} FROM ${totals_after_load}
