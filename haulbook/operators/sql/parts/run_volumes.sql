-- Given `ledger`: its live rows per tank and day.
SELECT tank_id, record_date, count(*) AS tickets, sum(net_barrels) AS run_volume
FROM ledger
WHERE delete_flag <> 1 AND tank_id IS NOT NULL AND record_date IS NOT NULL
GROUP BY ALL
