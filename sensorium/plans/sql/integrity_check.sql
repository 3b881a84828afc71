-- Key, reference, not-null and length violations of stations, sensors and measurements.
SELECT DISTINCT * FROM (
    SELECT 'stations' AS table_name, 'dup_key' AS rule, box_id AS row_key FROM stations
    WHERE box_id IN (SELECT box_id FROM stations GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'stations', 'dup_name', box_id FROM stations
    WHERE name IN (SELECT name FROM stations WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'stations', 'not_null', box_id FROM stations
    WHERE name IS NULL OR created_at IS NULL OR updated_at IS NULL
    UNION ALL
    SELECT 'stations', 'too_long', box_id FROM stations
    WHERE length(box_id) > 50 OR length(name) > 100 OR length(exposure) > 50 OR length(model) > 100
    UNION ALL
    SELECT 'sensors', 'dup_key', sensor_id FROM sensors
    WHERE sensor_id IN (SELECT sensor_id FROM sensors GROUP BY 1 HAVING count(*) > 1)
    UNION ALL
    SELECT 'sensors', 'orphan', sensor_id FROM sensors
    WHERE box_id IS NOT NULL AND box_id NOT IN (SELECT box_id FROM stations WHERE box_id IS NOT NULL)
    UNION ALL
    SELECT 'sensors', 'not_null', sensor_id FROM sensors WHERE sensor_type IS NULL OR unit IS NULL
    UNION ALL
    SELECT 'sensors', 'too_long', sensor_id FROM sensors
    WHERE length(sensor_id) > 50 OR length(sensor_type) > 50 OR length(title) > 100
       OR length(unit) > 20 OR length(icon) > 50
    UNION ALL
    SELECT 'measurements', 'dup_key', CAST(id AS VARCHAR) FROM measurements
    GROUP BY id, sensor_id, value, measurement_timestamp HAVING count(*) > 1
    UNION ALL
    SELECT 'measurements', 'orphan', CAST(id AS VARCHAR) FROM measurements
    WHERE sensor_id NOT IN (SELECT sensor_id FROM sensors)
    UNION ALL
    SELECT 'measurements', 'not_finite', CAST(id AS VARCHAR) FROM measurements
    WHERE value IS NULL OR NOT isfinite(value)
)
