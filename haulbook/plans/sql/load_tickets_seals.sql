WITH load_batch AS ${whole_batch} FROM ${seals_after_load}
