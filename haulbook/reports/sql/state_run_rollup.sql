SELECT (3 - grouping(state_id) - grouping(month) - grouping(product_type))::INTEGER AS level,
       state_id, month, product_type, count(*) AS tickets, count(DISTINCT tank_id) AS tank_count,
       sum(net_barrels) AS net_barrels
FROM (
    SELECT r.*, state_id, date_trunc('month', record_date)::DATE AS month
    FROM run_tickets r LEFT JOIN tanks USING (tank_id)
    WHERE delete_flag <> 1 AND r.product_code = 2
)
GROUP BY ROLLUP (state_id, month, product_type)
HAVING count(*) > 0
