-- Given `load_batch`: the seal history after both passes.
WITH after_direct AS (
    WITH batch AS (FROM load_batch WHERE route = 'direct'), history AS (FROM seals)
    FROM ${updated_seals}
),
batch AS (FROM load_batch WHERE route = 'mapped'),
history AS (FROM after_direct)
FROM ${updated_seals}
