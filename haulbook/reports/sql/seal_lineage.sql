WITH RECURSIVE filed AS ${numbered_seals},
nodes AS (SELECT DISTINCT tank_id, seal FROM filed),
links AS (
    SELECT f.tank_id, f.seal, first(removed ORDER BY date_on NULLS LAST, removed) AS previous_seal
    FROM filed f JOIN nodes n ON n.tank_id = f.tank_id AND n.seal = f.removed AND n.seal <> f.seal
    GROUP BY ALL
), descent AS (
    SELECT tank_id, seal, seal AS root_seal, 0::BIGINT AS depth
    FROM nodes ANTI JOIN links USING (tank_id, seal)
    UNION ALL
    SELECT l.tank_id, l.seal, root_seal, depth + 1
    FROM descent d JOIN links l ON l.tank_id = d.tank_id AND l.previous_seal = d.seal
)
SELECT tank_id, seal, previous_seal, root_seal, depth
FROM nodes LEFT JOIN links USING (tank_id, seal) LEFT JOIN descent USING (tank_id, seal)
