-- Issued forecast values paired with the observed hourly mean at their target time.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
), h AS (
    SELECT sensor_id, date_trunc('hour', ts) AS time_bucket, avg(value) AS value, count(*) AS cnt
    FROM r GROUP BY 1, 2
), p AS (
    SELECT f.forecast_id, f.sensor_id, f.issued_at AT TIME ZONE 'UTC' AS issued_at, f.horizon_hours,
           f.issued_at AT TIME ZONE 'UTC' + to_hours(f.horizon_hours) AS target_time,
           f.predicted_value AS predicted, h.value AS actual
    FROM forecast_log f
    JOIN h ON h.sensor_id = f.sensor_id AND h.time_bucket = f.issued_at AT TIME ZONE 'UTC' + to_hours(f.horizon_hours)
    WHERE f.predicted_value IS NOT NULL
)
SELECT * FROM p
