WITH hauls AS (
    SELECT record_id, lease, tank_key, open_ts, lower(rtrim(seal_on, ' ')) AS fitted,
           lower(rtrim(seal_off, ' ')) AS removed
    FROM ${typed_tickets}
    WHERE lease <> '' AND rtrim(tank_number, ' ') <> ''
)
SELECT a.record_id, a.fitted AS seal, b.record_id AS removed_by, a.open_ts AS fitted_ts,
       b.open_ts AS removed_ts
FROM hauls a JOIN hauls b ON a.lease = b.lease AND a.tank_key = b.tank_key AND a.fitted = b.removed
WHERE a.fitted <> '' AND b.open_ts > a.open_ts AND b.open_ts <= a.open_ts + INTERVAL 14 DAY
QUALIFY row_number() OVER (PARTITION BY a.record_id ORDER BY b.open_ts, b.record_id) = 1
