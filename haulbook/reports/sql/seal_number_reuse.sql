SELECT seal, count(DISTINCT tank_id) AS tank_count,
       count(DISTINCT tank_id) FILTER (on_flag = 1) AS tanks_on, count(*) AS row_count,
       min(date_on) AS first_date_on, max(date_on) AS last_date_on
FROM ${numbered_seals}
GROUP BY seal
HAVING tank_count > 1
