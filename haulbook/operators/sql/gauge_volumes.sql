WITH gauges AS (
    SELECT record_id, tank_id, record_date,
           12::DOUBLE * open_feet + open_inch + open_numer / 4 AS open_height,
           12::DOUBLE * close_feet + close_inch + close_numer / 4 AS close_height
    FROM ${direct_batch}
),
levels AS (SELECT tank_id, record_date, unnest([open_height, close_height]) AS height FROM gauges),
volumes AS ${chart_volumes}
SELECT g.record_id, g.tank_id, o.chart_date, open_height, close_height,
       o.barrels AS open_barrels, c.barrels AS close_barrels
FROM gauges g
LEFT JOIN volumes o ON o.tank_id = g.tank_id AND o.record_date = g.record_date
                   AND o.height IS NOT DISTINCT FROM open_height
LEFT JOIN volumes c ON c.tank_id = g.tank_id AND c.record_date = g.record_date
                   AND c.height = close_height
