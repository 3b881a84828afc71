-- Recent hourly history and the newest forecast as one tagged series.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
), h AS (
    SELECT sensor_id, date_trunc('hour', ts) AS time_bucket, avg(value) AS value, count(*) AS cnt
    FROM r GROUP BY 1, 2
), newest AS (
    SELECT * FROM forecast_log
    WHERE (sensor_id, forecast_id) IN (
        SELECT (sensor_id, arg_max(forecast_id, (issued_at, forecast_id))) FROM forecast_log GROUP BY sensor_id)
)
SELECT sensor_id, time_bucket AS timestamp, value, 'historical' AS type FROM h
WHERE sensor_id IN (SELECT sensor_id FROM forecast_log)
  AND time_bucket >= TIMESTAMP '2025-01-01' - INTERVAL 31 DAY AND time_bucket < TIMESTAMP '2025-01-01'
UNION ALL
SELECT sensor_id, issued_at AT TIME ZONE 'UTC' + to_hours(horizon_hours), predicted_value, 'predicted'
FROM newest
