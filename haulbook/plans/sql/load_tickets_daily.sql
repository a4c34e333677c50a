WITH load_batch AS ${whole_batch} FROM ${daily_after_load}
