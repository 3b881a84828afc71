-- Monday-aligned weekly buckets over 2024: mean of valid readings and their count.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
)
SELECT sensor_id, time_bucket(INTERVAL '1 week', ts) AS time_bucket, count(*) AS count,
       avg(value) AS aggregated_value
FROM r
WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2025-01-01'
GROUP BY 1, 2
