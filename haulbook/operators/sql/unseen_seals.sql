SELECT record_id, tank_id, seal_on AS seal_number, seal_type
FROM ${whole_batch}
WHERE rtrim(seal_on, ' ') <> '' AND NOT EXISTS (
    FROM seals s
    WHERE s.object_type = 3 AND s.object_id = tank_id
      AND lower(rtrim(s.seal_number, ' ')) = lower(rtrim(seal_on, ' '))
)
