WITH levels AS (
    SELECT tank_id, record_date, unnest([open_total_inches, close_total_inches]) AS height
    FROM run_tickets
), volumes AS ${chart_volumes},
hauls AS (
    SELECT r.*, o.barrels - c.barrels AS gauged
    FROM run_tickets r
    JOIN volumes o USING (tank_id, record_date)
    JOIN volumes c USING (tank_id, record_date)
    WHERE o.height = open_total_inches AND c.height = close_total_inches AND delete_flag <> 1
)
SELECT hauler_id, date_trunc('month', record_date)::DATE AS month, count(*) AS tickets,
       sum(gauged) AS gauged_barrels, sum(gross_barrels) AS ticketed_barrels,
       sum(gross_barrels) / sum(gauged) AS ticketed_share,
       count(*) FILTER (gross_barrels < 0.97 * gauged) AS short_tickets
FROM hauls
WHERE gauged > 0 AND gross_barrels > 0
GROUP BY ALL
