SELECT tank_key, count(*) AS estimated_rows
FROM ${typed_tickets}
WHERE tank_number IS NOT NULL
GROUP BY tank_key
HAVING 100 * count(*) >= (SELECT count(tank_number) FROM inbox)
