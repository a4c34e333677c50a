SELECT purchaser_id, hauler_id, date_trunc('month', record_date)::DATE AS month,
       count(*) AS tickets, count(DISTINCT tank_id) AS tank_count,
       sum(r.gross_barrels) AS gross_barrels, sum(r.net_barrels) AS net_barrels,
       sum(converted_gravity * r.net_barrels) FILTER (r.net_barrels > 0)
           / sum(r.net_barrels) FILTER (r.net_barrels > 0 AND converted_gravity IS NOT NULL)
           AS mean_gravity,
       sum(bsw_percent * r.net_barrels) FILTER (r.net_barrels > 0)
           / sum(r.net_barrels) FILTER (r.net_barrels > 0 AND bsw_percent IS NOT NULL) AS mean_bsw
FROM run_tickets r
WHERE delete_flag <> 1 AND product_code = 2 AND record_date IS NOT NULL
GROUP BY ALL
