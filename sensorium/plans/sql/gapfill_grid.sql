-- Complete December 2024 hourly grid per sensor with readings in it; empty hours NULL.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
), h AS (
    SELECT sensor_id, date_trunc('hour', ts) AS time_bucket, avg(value) AS value, count(*) AS count
    FROM r
    WHERE ts >= TIMESTAMP '2024-12-01' AND ts < TIMESTAMP '2025-01-01'
    GROUP BY 1, 2
), g AS (
    SELECT k.sensor_id, t.time_bucket, h.value, h.count
    FROM (SELECT DISTINCT sensor_id FROM h) k
    CROSS JOIN (SELECT range AS time_bucket
                FROM range(TIMESTAMP '2024-12-01', TIMESTAMP '2025-01-01', INTERVAL 1 HOUR)) t
    LEFT JOIN h ON h.sensor_id = k.sensor_id AND h.time_bucket = t.time_bucket
), n AS (
    SELECT g.*,
           max(CASE WHEN value IS NOT NULL THEN time_bucket END) OVER (
               PARTITION BY sensor_id ORDER BY time_bucket
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t0,
           min(CASE WHEN value IS NOT NULL THEN time_bucket END) OVER (
               PARTITION BY sensor_id ORDER BY time_bucket
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS t1
    FROM g
), f AS (
    SELECT n.*, a.value AS v0, b.value AS v1,
           first_value(n.value IGNORE NULLS) OVER (PARTITION BY n.sensor_id ORDER BY n.time_bucket
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS v_first
    FROM n
    LEFT JOIN h a ON a.sensor_id = n.sensor_id AND a.time_bucket = n.t0
    LEFT JOIN h b ON b.sensor_id = n.sensor_id AND b.time_bucket = n.t1
)
SELECT sensor_id, time_bucket, count, value AS aggregated_value FROM f
