WITH readings AS (
    SELECT sender, unnest([open_numer, close_numer]) AS numer,
           unnest([open_denom, close_denom]) AS denom
    FROM ${typed_tickets}
)
SELECT sender, denom, count(*) AS readings,
       if(denom <> 0, count(*) FILTER (drift > 0), NULL) AS drifting_readings,
       avg(drift) AS mean_drift_inches, max(drift) AS max_drift_inches
FROM (SELECT *, abs(numer / 4 - numer / nullif(denom, 0)) AS drift FROM readings)
WHERE numer IS NOT NULL
GROUP BY sender, denom
