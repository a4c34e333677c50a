WITH entries AS (
    SELECT l.*, t.tank_id IS NOT NULL AS known, t.product_code IS NOT DISTINCT FROM 2 AS oil,
           count(*) OVER (PARTITION BY lease, tank_key, l.tank_id) AS repeats
    FROM ${tank_links} l LEFT JOIN tanks t ON t.tank_id = l.tank_id
)
SELECT lease, tank_key AS external_key, count(*) AS row_count,
       count(DISTINCT tank_id) FILTER (oil) AS oil_tanks,
       coalesce(max(repeats) FILTER (oil), 0) AS max_multiplier,
       count(*) FILTER (NOT known) AS unknown_rows,
       count(*) FILTER (known AND NOT oil) AS non_oil_rows
FROM entries
GROUP BY lease, tank_key
HAVING NOT (row_count = 1 AND oil_tanks = 1)
