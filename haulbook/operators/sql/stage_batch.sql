WITH batch AS ${whole_batch}
SELECT s.*, route FROM ${staged_columns} s JOIN batch USING (record_id, tank_id)
