-- Per known sensor: count, mean, min, max and sample deviation of valid 2024 readings.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
), s AS (
    SELECT sensor_id, count(*) AS count, avg(value) AS mean, min(value) AS min,
           max(value) AS max, stddev_samp(value) AS stddev
    FROM r
    WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2025-01-01'
    GROUP BY 1
)
SELECT k.sensor_id, coalesce(s.count, 0) AS count, s.mean, s.min, s.max, s.stddev
FROM (SELECT DISTINCT sensor_id FROM sensors) k LEFT JOIN s USING (sensor_id)
