WITH timed AS (FROM ${current_hauls} WHERE open_ts < close_ts)
SELECT a.record_id, lease, tank_key, a.open_ts, a.close_ts, count(*) AS overlap_count
FROM timed a JOIN timed b USING (lease, tank_key)
WHERE a.record_id <> b.record_id AND a.open_ts < b.close_ts AND b.open_ts < a.close_ts
GROUP BY ALL
