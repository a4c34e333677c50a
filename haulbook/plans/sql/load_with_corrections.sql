WITH load_batch AS ${corrected_batch} FROM ${totals_after_load}
