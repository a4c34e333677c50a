WITH both_versions AS (FROM ${load_tickets_ledger} UNION ALL SELECT *, 'before' FROM run_tickets)
SELECT tank_id, date_trunc('month', record_date)::DATE AS month,
       count(*) FILTER (action = 'inserted') AS inserted_rows,
       count(*) FILTER (action = 'updated') AS updated_rows,
       coalesce(sum(net_barrels) FILTER (action = 'before'), 0) AS net_before,
       coalesce(sum(net_barrels) FILTER (action <> 'before'), 0) AS net_after,
       month < DATE '2024-05-01' AS prior_period
FROM both_versions
WHERE delete_flag <> 1
GROUP BY tank_id, month
HAVING inserted_rows + updated_rows > 0
