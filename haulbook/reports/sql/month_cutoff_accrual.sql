SELECT state_id, date_trunc('month', ticket_date)::DATE AS haul_month,
       date_trunc('month', record_date)::DATE AS booked_month,
       count(*) AS tickets, count(DISTINCT tank_id) AS tank_count, sum(net_barrels) AS net_barrels
FROM run_tickets LEFT JOIN tanks USING (tank_id)
WHERE delete_flag <> 1 AND haul_month <> booked_month
GROUP BY ALL
