WITH reopened AS (
    SELECT * REPLACE (
        if(record_status = 1 AND strftime(ticket_ts, '%Y-%m') = '2024-04', 0, record_status)
            AS record_status
    )
    FROM inbox
), load_batch AS (WITH inbox AS (FROM reopened) FROM ${whole_batch})
FROM ${totals_after_load}
