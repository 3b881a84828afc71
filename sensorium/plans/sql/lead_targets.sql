-- Values 1 to 48 rows later in long form.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
), s AS (
    SELECT sensor_id, date_trunc('hour', ts) AS time_bucket, avg(value) AS value
    FROM r
    WHERE ts >= TIMESTAMP '2025-01-01' - INTERVAL 112 DAY AND ts < TIMESTAMP '2025-01-01'
    GROUP BY 1, 2
), p AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY time_bucket) AS pos FROM s
)
SELECT a.sensor_id, a.time_bucket, CAST(b.pos - a.pos AS INTEGER) AS horizon, b.value AS target,
       b.time_bucket AS target_time
FROM p a JOIN p b ON a.sensor_id = b.sensor_id AND b.pos - a.pos BETWEEN 1 AND 48
