WITH removals AS (
    SELECT tank_id, lower(rtrim(seal_off, ' ')) AS number,
           last(record_id ORDER BY route, record_order) AS removed_by
    FROM ${whole_batch}
    WHERE rtrim(seal_on, ' ') <> ''
    GROUP BY ALL
), retired_in_time AS (
    WITH batch AS ${corrected_batch}, history AS (FROM seals)
    SELECT object_id AS tank_id, lower(rtrim(seal_number, ' ')) AS number
    FROM ${marked_seals} WHERE retired
)
SELECT tank_id, seal_number, date_on, ticket_number_on, removed_by
FROM (SELECT *, object_id AS tank_id, lower(rtrim(seal_number, ' ')) AS number FROM ${install_seals})
SEMI JOIN retired_in_time USING (tank_id, number)
LEFT JOIN removals USING (tank_id, number)
WHERE on_flag IS DISTINCT FROM 2
