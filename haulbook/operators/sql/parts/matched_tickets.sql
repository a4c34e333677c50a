-- What each route would stage if it ran alone. The last two columns are settings of the run.
WITH eligible AS (
    SELECT * FROM ${typed_tickets}
    WHERE record_status = 0 AND ticket_type <> 4 AND well_formed
      AND rtrim(tank_number, ' ') NOT IN ('1', '2', '3')
), matches AS (
    SELECT record_id, tank_id, 'direct' AS route, 1::BIGINT AS match_count
    FROM eligible JOIN ${numbered_tanks} USING (tank_key)
    WHERE rtrim(tank_number, ' ') <> '' AND net_barrels > 0
    UNION ALL
    SELECT record_id, tank_id, 'mapped', count(*)
    FROM eligible JOIN ${tank_links} USING (lease, tank_key)
    GROUP BY record_id, tank_id
)
SELECT eligible.*, tank_id, route, match_count, tank_name, product_code, product_type,
       CASE WHEN route = 'mapped' AND state_id = 30 THEN state_date ELSE standard_date END
           AS record_date,
       standard_date AS volume_date,
       CASE WHEN product_type IN (2, 3) THEN product_type END AS oil_water_run_flag,
       coalesce(nullif(hauler_id, 0),
                MAP {'dunmarrow': 1003, 'quillbrack': 173, 'tessivane': 93}[sender],
                0) AS hauler_id,
       (SELECT coalesce(min(seal_type), 50) FROM seal_types
        WHERE lower(rtrim(description, ' ')) = lower(rtrim(replace(seal_location, '"', ''), ' '))
       ) AS seal_type,
       TIMESTAMP '2024-06-01 12:00:00' AS run_time,
       false AS true_fractions
FROM matches JOIN eligible USING (record_id) JOIN tanks USING (tank_id)
WHERE product_code = 2
