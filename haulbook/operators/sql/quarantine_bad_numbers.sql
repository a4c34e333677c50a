SELECT record_id, field, raw_value, submitter, ticket_number,
       (count(*) OVER (PARTITION BY record_id))::INTEGER AS bad_fields
FROM ${number_fields} JOIN inbox USING (record_id)
WHERE value IS NULL AND record_status = 0
