-- The current version of each haul that has a start time, with its times, meters and seals.
SELECT record_id, lease, tank_key, open_ts, close_ts, open_meter, close_meter, seal_off, seal_on
FROM ${current_tickets} JOIN inbox USING (record_id)
WHERE open_ts IS NOT NULL
