WITH batch AS ${whole_batch}, history AS (FROM seals)
SELECT * EXCLUDE (retired) FROM ${marked_seals} WHERE action <> 'kept'
