WITH centred AS (
    SELECT tank_id, ticket_number, record_date, converted_gravity,
           median(converted_gravity) OVER (PARTITION BY tank_id) AS median_gravity
    FROM run_tickets
    WHERE delete_flag <> 1 AND tank_id IS NOT NULL AND converted_gravity IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY tank_id) >= 10
)
SELECT *, median(abs(converted_gravity - median_gravity)) OVER (PARTITION BY tank_id) AS spread
FROM centred
QUALIFY abs(converted_gravity - median_gravity) > 7.413 * spread
