-- Given `levels` (tank_id, record_date, height): the chart and the barrels of each distinct one.
WITH points AS (SELECT * FROM strapping WHERE barrels IS NOT NULL),
charted AS (
    SELECT DISTINCT tank_id, record_date, height,
           (SELECT max(effective_date) FROM points p
            WHERE p.tank_id = l.tank_id AND p.effective_date <= l.record_date) AS chart_date
    FROM levels l
), bracketed AS (
    SELECT c.*,
           max({'x': inches, 'y': barrels}) FILTER (inches <= height) AS low,
           min({'x': inches, 'y': barrels}) FILTER (inches >= height) AS high
    FROM charted c LEFT JOIN points p ON p.tank_id = c.tank_id AND p.effective_date = c.chart_date
    GROUP BY ALL
)
SELECT tank_id, record_date, height, chart_date,
       CASE WHEN low.x = high.x THEN low.y
            ELSE low.y + (height - low.x) * (high.y - low.y) / (high.x - low.x) END AS barrels
FROM bracketed
