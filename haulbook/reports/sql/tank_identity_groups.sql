WITH RECURSIVE numbered AS (FROM ${numbered_tanks} WHERE tank_key <> ''),
entries AS (FROM ${tank_links} SEMI JOIN tanks USING (tank_id) WHERE tank_key <> ''),
links AS (
    SELECT x.tank_id AS a, y.tank_id AS b FROM numbered x JOIN numbered y USING (tank_key)
    UNION SELECT x.tank_id, y.tank_id FROM entries x JOIN entries y USING (lease, tank_key)
    UNION SELECT x.tank_id, y.tank_id FROM entries x JOIN numbered y USING (tank_key)
    UNION SELECT y.tank_id, x.tank_id FROM entries x JOIN numbered y USING (tank_key)
), reached AS (
    SELECT tank_id, tank_id AS other FROM tanks
    UNION SELECT tank_id, b FROM reached JOIN links ON a = other
)
SELECT tank_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY tank_id
