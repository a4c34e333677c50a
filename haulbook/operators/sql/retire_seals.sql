WITH batch AS ${whole_batch}, history AS (FROM seals)
SELECT * EXCLUDE (action, retired) FROM ${marked_seals} WHERE retired
