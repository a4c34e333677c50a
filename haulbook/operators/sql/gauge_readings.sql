WITH sides AS (
    SELECT record_id, unnest(['open', 'close']) AS side,
           12::DOUBLE * unnest([open_feet, close_feet]) + unnest([open_inch, close_inch]) AS inches,
           unnest([open_numer, close_numer]) AS numer, unnest([open_denom, close_denom]) AS denom
    FROM ${typed_tickets}
)
SELECT record_id, side, numer::DOUBLE AS insert_quarter, inches + numer / 4 AS insert_inches,
       4 * (numer / nullif(denom, 0)) AS update_quarter,
       inches + numer / nullif(denom, 0) AS update_inches
FROM sides
