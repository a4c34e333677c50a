SELECT record_id, lease_number, tank_number,
       record_id IN (SELECT record_id FROM ${direct_batch}) AS taken
FROM inbox
WHERE record_status = 0
