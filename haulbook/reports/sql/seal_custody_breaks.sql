WITH steps AS (
    SELECT record_id, lease, tank_key, open_ts, lag(record_id) OVER in_turn AS previous_record_id,
           lag(seal_on) OVER in_turn AS expected_seal, seal_off AS found_seal
    FROM ${current_hauls}
    WINDOW in_turn AS (PARTITION BY lease, tank_key ORDER BY open_ts, record_id)
)
SELECT *,
       CASE WHEN coalesce(rtrim(expected_seal, ' '), '') = '' THEN 'left_unsealed'
            WHEN coalesce(rtrim(found_seal, ' '), '') = '' THEN 'not_recorded'
            WHEN lower(rtrim(expected_seal, ' ')) <> lower(rtrim(found_seal, ' ')) THEN 'mismatch'
       END AS issue
FROM steps
WHERE previous_record_id IS NOT NULL AND issue IS NOT NULL
