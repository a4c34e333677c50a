WITH months AS (
    SELECT tank_id, date_trunc('month', record_date)::DATE AS month, count(*) AS days,
           first(beginning_oil ORDER BY record_date) FILTER (beginning_oil IS NOT NULL)
               AS opening_oil,
           sum(d.production_oil) AS production_oil, sum(total_runs_oil) AS runs_oil,
           last(ending_oil ORDER BY record_date) FILTER (ending_oil IS NOT NULL) AS closing_oil,
           sum(d.production_water) AS production_water,
           count(*) FILTER (d.production_oil < 0) AS negative_days
    FROM tank_daily d
    GROUP BY ALL
)
SELECT *, abs(opening_oil + production_oil - runs_oil - closing_oil) <= 0.005 AS balanced
FROM months
