WITH batch AS ${direct_batch}, history AS (FROM seals) FROM ${updated_seals}
