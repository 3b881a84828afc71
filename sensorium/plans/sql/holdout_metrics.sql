-- MAE, MAEP and R squared of issued forecasts per sensor and horizon 1-24.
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
), g AS (
    SELECT sensor_id, horizon_hours AS horizon, count(*) AS n, avg(abs(actual - predicted)) AS mae,
           100 * avg(abs((actual - predicted) / (actual + 1e-8))) AS maep,
           sum((actual - predicted) ^ 2) AS sse, var_pop(actual) * count(*) AS sst,
           min(actual) = max(actual) AS const,
           bool_and(abs(actual - predicted) <= 1e-8 + 1e-5 * abs(predicted)) AS close
    FROM p WHERE horizon_hours BETWEEN 1 AND 24 GROUP BY 1, 2
)
SELECT s.sensor_id, CAST(k.horizon AS INTEGER) AS horizon, coalesce(g.n, 0) AS n, g.mae, g.maep,
       CASE WHEN g.n < 2 THEN NULL WHEN g.const THEN CASE WHEN g.close THEN 1.0 END
            ELSE 1 - g.sse / g.sst END AS r2
FROM (SELECT DISTINCT sensor_id FROM forecast_log) s CROSS JOIN range(1, 25) k(horizon)
LEFT JOIN g ON g.sensor_id = s.sensor_id AND g.horizon = k.horizon
