-- Last 31 days of hourly means with each horizon's mean forecast and the naive value.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
), h AS (
    SELECT sensor_id, date_trunc('hour', ts) AS time_bucket, avg(value) AS value, count(*) AS cnt
    FROM r GROUP BY 1, 2
), hs AS (
    SELECT h.*, lag(value, 24) OVER (PARTITION BY sensor_id ORDER BY time_bucket) AS naive
    FROM h WHERE sensor_id IN (SELECT sensor_id FROM forecast_log) AND time_bucket < TIMESTAMP '2025-01-01'
), a AS (
    SELECT * FROM hs WHERE time_bucket >= TIMESTAMP '2025-01-01' - INTERVAL 31 DAY
), pr AS (
    SELECT sensor_id, horizon_hours AS horizon, issued_at AT TIME ZONE 'UTC' + to_hours(horizon_hours) AS time_bucket,
           avg(predicted_value) AS predicted
    FROM forecast_log WHERE horizon_hours BETWEEN 1 AND 24 GROUP BY 1, 2, 3
), b AS (
    SELECT a.sensor_id, CAST(k.horizon AS INTEGER) AS horizon, a.time_bucket, a.value AS actual,
           pr.predicted, a.naive
    FROM a CROSS JOIN range(1, 25) k(horizon)
    LEFT JOIN pr ON pr.sensor_id = a.sensor_id AND pr.horizon = k.horizon AND pr.time_bucket = a.time_bucket
)
SELECT * FROM b
