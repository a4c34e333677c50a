WITH batch AS ${direct_batch} FROM ${staged_columns}
