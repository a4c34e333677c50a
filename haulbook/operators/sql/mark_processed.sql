SELECT * REPLACE (
    if(record_id IN (SELECT record_id FROM ${whole_batch}), 1, record_status) AS record_status
)
FROM inbox
