WITH load_batch AS ${whole_batch} FROM ${totals_after_load}
