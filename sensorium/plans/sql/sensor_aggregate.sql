-- Hourly means of every known sensor over 2024, smoothed over five non-empty buckets.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
), h AS (
    SELECT sensor_id, date_trunc('hour', ts) AS time_bucket, count(*) AS count, avg(value) AS mean
    FROM r
    WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2025-01-01'
    GROUP BY 1, 2
)
SELECT h.sensor_id, h.time_bucket, h.count,
       avg(h.mean) OVER (PARTITION BY h.sensor_id ORDER BY h.time_bucket
                         ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS aggregated_value,
       s.unit
FROM h JOIN sensors s ON s.sensor_id = h.sensor_id
