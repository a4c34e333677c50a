WITH trailing_days AS (
    SELECT d.tank_id, d.record_date,
           count(p.production_oil) FILTER (d.record_date - p.record_date < 7) AS days_7,
           avg(p.production_oil) FILTER (d.record_date - p.record_date < 7) AS mean_7,
           count(p.production_oil) AS days_30, avg(p.production_oil) AS mean_30
    FROM tank_daily d
    JOIN tank_daily p ON p.tank_id = d.tank_id AND d.record_date - p.record_date BETWEEN 0 AND 29
    GROUP BY ALL
)
SELECT *, days_7 >= 4 AND days_30 >= 15 AND mean_30 > 1 AND mean_7 < 0.7 * mean_30 AS sharp_drop
FROM trailing_days
