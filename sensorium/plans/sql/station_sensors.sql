-- First page (100 rows) of each stored station's sensors in id order.
SELECT s.box_id, CAST(row_number() OVER (PARTITION BY s.box_id ORDER BY s.sensor_id) AS INTEGER) AS position,
       s.sensor_id, s.title, s.sensor_type, s.unit, s.icon
FROM sensors s
WHERE s.box_id IN (SELECT box_id FROM stations)
QUALIFY position <= 100
