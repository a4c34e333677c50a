WITH points AS (
    SELECT *, barrels < lag(barrels) OVER (PARTITION BY tank_id, effective_date ORDER BY inches)
                  AS falls
    FROM strapping
    WHERE barrels IS NOT NULL
), charts AS (
    SELECT tank_id, effective_date,
           lead(effective_date) OVER (PARTITION BY tank_id ORDER BY effective_date) - 1 AS valid_to,
           count(*) AS points, min(inches) AS min_inches, max(inches) AS max_inches,
           count(*) FILTER (falls) AS falling_steps
    FROM points
    GROUP BY tank_id, effective_date
)
SELECT c.*, count(close_total_inches) AS tickets,
       count(*) FILTER (close_total_inches NOT BETWEEN min_inches AND max_inches) AS tickets_outside
FROM charts c
LEFT JOIN run_tickets r
  ON r.tank_id = c.tank_id AND delete_flag <> 1
 AND record_date BETWEEN effective_date AND coalesce(valid_to, DATE 'infinity')
GROUP BY ALL
