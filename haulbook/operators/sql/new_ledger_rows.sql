WITH batch AS ${direct_batch} FROM ${booked_rows}
