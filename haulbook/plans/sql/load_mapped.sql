WITH load_batch AS ${mapped_batch} FROM ${totals_after_load}
