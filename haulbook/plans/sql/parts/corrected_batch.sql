-- The batch of a whole load with all four corrections.
SELECT * REPLACE (
    printf('%020d', dense_rank() OVER (ORDER BY ticket_ts NULLS FIRST, record_order))
        AS record_order,
    record_date AS volume_date, 1 AS match_count, true AS true_fractions
)
FROM ${whole_batch}
