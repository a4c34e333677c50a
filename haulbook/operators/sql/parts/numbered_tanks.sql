-- The tanks with the key of their number.
SELECT *,
       lower(rtrim(coalesce(nullif(ltrim(hauler_tank_number, '0'), ''), hauler_tank_number), ' '))
           AS tank_key
FROM tanks
