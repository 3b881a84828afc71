-- Last observed hourly value and the extreme upcoming values of each sensor's newest forecast.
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
), pts AS (
    SELECT sensor_id, predicted_value AS v, issued_at AT TIME ZONE 'UTC' + to_hours(horizon_hours) AS t
    FROM newest WHERE predicted_value IS NOT NULL
      AND issued_at AT TIME ZONE 'UTC' + to_hours(horizon_hours) > TIMESTAMP '2025-01-01'
), e AS (
    SELECT sensor_id, arg_min(v, (-v, t)) AS max_value, arg_min(t, (-v, t)) AS max_time,
           arg_min(v, (v, t)) AS min_value, arg_min(t, (v, t)) AS min_time
    FROM pts GROUP BY 1
), l AS (
    SELECT sensor_id, arg_max(value, time_bucket) AS last_value FROM h
    WHERE time_bucket < TIMESTAMP '2025-01-01' GROUP BY 1
)
SELECT s.sensor_id, l.last_value, e.max_value, e.max_time, e.min_value, e.min_time
FROM (SELECT DISTINCT sensor_id FROM forecast_log) s
LEFT JOIN l USING (sensor_id) LEFT JOIN e USING (sensor_id)
