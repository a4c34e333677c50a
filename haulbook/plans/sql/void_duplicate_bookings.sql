WITH ranked AS (
    SELECT l.tank_id, record_date, net_barrels,
           first_date IS NOT NULL AND 1 < row_number() OVER (
               PARTITION BY l.tank_id, ticket, first_date
               ORDER BY user_date_stamp DESC NULLS LAST, user_time_stamp DESC NULLS LAST,
                        net_barrels DESC NULLS LAST, record_date DESC) AS surplus
    FROM run_tickets l
    LEFT JOIN ${ledger_duplicate_groups} g
        ON g.tank_id = l.tank_id AND ticket = lower(rtrim(ticket_number, ' '))
       AND record_date BETWEEN first_date AND last_date
    WHERE delete_flag <> 1
), days AS (
    SELECT tank_id, record_date, count(*) FILTER (surplus) AS voided_rows,
           coalesce(sum(net_barrels) FILTER (surplus), 0) AS voided_barrels,
           coalesce(sum(net_barrels) FILTER (NOT surplus), 0) AS run_volume
    FROM ranked GROUP BY tank_id, record_date HAVING voided_rows > 0
)
SELECT days.*, data_source_code IS NOT NULL AS daily_updated,
       ending_oil - beginning_oil + run_volume AS production_oil
FROM days
LEFT JOIN (FROM tank_daily WHERE data_source_code IN (0, 15, 17, 19)) USING (tank_id, record_date)
