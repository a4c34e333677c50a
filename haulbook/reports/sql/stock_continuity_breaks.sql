SELECT d.tank_id, d.record_date, p.record_date AS previous_date,
       (d.record_date - p.record_date - 1)::INTEGER AS missing_days,
       p.ending_oil AS previous_ending, d.beginning_oil,
       CASE WHEN missing_days > 0 THEN 'gap'
            WHEN p.ending_oil IS NULL OR d.beginning_oil IS NULL THEN 'unknown'
            WHEN abs(p.ending_oil - d.beginning_oil) > 0.005 THEN 'mismatch' END AS issue
FROM tank_daily d ASOF JOIN tank_daily p ON p.tank_id = d.tank_id AND p.record_date < d.record_date
WHERE issue IS NOT NULL
