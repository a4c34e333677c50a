WITH months AS (
    SELECT state_id, date_trunc('month', record_date)::DATE AS month, tank_id, tank_name,
           round(sum(production_oil::VARCHAR::DECIMAL(38, 18)), 2)::DOUBLE AS production_oil
    FROM tank_daily JOIN tanks USING (tank_id)
    WHERE product_code = 2 AND production_oil IS NOT NULL
    GROUP BY ALL
)
SELECT state_id, month,
       (row_number() OVER (
           PARTITION BY state_id, month ORDER BY production_oil DESC, tank_id
       ))::INTEGER AS position,
       tank_id, tank_name, production_oil
FROM months
QUALIFY position <= 10
