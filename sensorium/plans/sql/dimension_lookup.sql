-- Stored sensor rows and station names for sensor ids seen in the readings.
SELECT s.sensor_id, s.box_id, s.title, s.sensor_type, s.unit, st.name AS station_name
FROM sensors s LEFT JOIN stations st ON st.box_id = s.box_id
WHERE s.sensor_id IN (SELECT sensor_id FROM measurements)
