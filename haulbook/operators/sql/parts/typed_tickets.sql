-- The inbox with typed numbers, match keys, both accounting dates and the record order.
WITH numbers AS (
    SELECT record_id, map(list(field), list(value)) AS number, count(value) = count(*) AS readable
    FROM ${number_fields}
    GROUP BY record_id
)
SELECT inbox.* REPLACE (
           number['gross_barrels'] AS gross_barrels,
           number['net_barrels'] AS net_barrels,
           number['bsw_percent'] AS bsw_percent,
           number['open_feet']::INTEGER AS open_feet,
           number['open_inch']::INTEGER AS open_inch,
           number['open_numer']::INTEGER AS open_numer,
           number['open_denom']::INTEGER AS open_denom,
           number['close_feet']::INTEGER AS close_feet,
           number['close_inch']::INTEGER AS close_inch,
           number['close_numer']::INTEGER AS close_numer,
           number['close_denom']::INTEGER AS close_denom
       ),
       coalesce(readable, true) AS well_formed,
       lower(rtrim(submitter, ' ')) AS sender,
       lower(rtrim(lease_number, ' ')) AS lease,
       lower(rtrim(coalesce(nullif(ltrim(tank_number, '0'), ''), tank_number), ' ')) AS tank_key,
       ticket_ts::DATE AS ticket_date,
       CASE WHEN day(ticket_ts) > 1 THEN ticket_date + 1
            WHEN ticket_ts::TIME < TIME '07:00:00' THEN ticket_date - 1
            ELSE ticket_date END AS standard_date,
       CASE WHEN day(ticket_ts) > 1 THEN ticket_date
            WHEN ticket_ts::TIME < TIME '07:00:00' THEN ticket_date - 1
            ELSE ticket_date + 1 END AS state_date,
       record_id[25:] || record_id[20:23]
           || array_to_string(list_reverse(regexp_extract_all(record_id[:18], '[0-9a-f]{2}')), '')
           AS record_order
FROM inbox LEFT JOIN numbers USING (record_id)
