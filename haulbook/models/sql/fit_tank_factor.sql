WITH hauls AS (
    SELECT tank_id, gross_barrels, open_total_inches - close_total_inches AS fall
    FROM run_tickets
    WHERE delete_flag <> 1 AND tank_id IS NOT NULL AND gross_barrels > 0 AND fall > 0
), fits AS (
    SELECT tank_id, count(*) AS tickets,
           sum(fall * gross_barrels) / sum(fall * fall) AS barrels_per_inch
    FROM hauls GROUP BY tank_id HAVING count(*) >= 5
)
SELECT tank_id, tickets, barrels_per_inch,
       sqrt(avg((gross_barrels - barrels_per_inch * fall) ** 2)) AS rms_error,
       tank_id IN (SELECT tank_id FROM strapping WHERE barrels IS NOT NULL) AS has_chart
FROM fits JOIN hauls USING (tank_id)
GROUP BY tank_id, tickets, barrels_per_inch
