SELECT sender,
       CASE WHEN age <= 2 THEN 'fresh' WHEN age <= 7 THEN 'week' WHEN age <= 30 THEN 'month'
            WHEN age > 30 THEN 'older' ELSE 'unknown' END AS age_band,
       count(*) AS tickets, sum(net_barrels) AS net_barrels, min(received_ts) AS oldest_received
FROM (SELECT *, DATE '2024-06-01' - received_ts::DATE AS age FROM ${typed_tickets})
WHERE record_status = 0
GROUP BY ALL
