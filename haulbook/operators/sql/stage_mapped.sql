WITH batch AS ${mapped_batch} FROM ${staged_columns}
