-- Reading count and mean per known sensor with unit, title, station name and time zone.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
), a AS (
    SELECT sensor_id, count(*) AS reading_count, avg(value) AS mean_value FROM r GROUP BY 1
)
SELECT a.sensor_id, a.reading_count, a.mean_value, s.unit, s.title, s.box_id,
       st.name AS station_name, si.timezone
FROM a JOIN sensors s USING (sensor_id)
LEFT JOIN stations st ON st.box_id = s.box_id
LEFT JOIN sites si ON si.box_id = s.box_id
