-- The tank seals that have a number, with both numbers in comparable form.
SELECT object_id AS tank_id, lower(rtrim(seal_number, ' ')) AS seal,
       lower(rtrim(seal_number_removed, ' ')) AS removed, date_on, on_flag
FROM seals
WHERE object_type = 3 AND object_id IS NOT NULL AND seal <> ''
