WITH dated AS (FROM ${numbered_seals} WHERE date_on IS NOT NULL),
fitted AS (
    SELECT tank_id, seal, min(date_on) AS date_on, bool_or(on_flag IS DISTINCT FROM 2) AS flagged_on
    FROM dated GROUP BY ALL
), periods AS (
    SELECT *, (SELECT min(d.date_on) FROM dated d
               WHERE d.tank_id = f.tank_id AND d.removed = f.seal AND d.seal <> f.seal
                 AND d.date_on >= f.date_on) AS date_removed
    FROM fitted f
)
SELECT tank_id, seal, date_on, date_removed, (date_removed - date_on)::INTEGER AS days_on,
       flagged_on, flagged_on AND date_removed IS NOT NULL AS stale
FROM periods
