-- Registered models up to 24 hours with naive baseline, improvement and skill.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
), w AS (
    SELECT DISTINCT sensor_id, last_trained_at AT TIME ZONE 'UTC' AS window_end
    FROM model_registry WHERE last_trained_at IS NOT NULL
), wh AS (
    SELECT w.sensor_id, w.window_end, date_trunc('hour', r.ts) AS time_bucket, avg(r.value) AS value,
           count(*) AS count
    FROM w JOIN r ON r.sensor_id = w.sensor_id AND r.ts >= w.window_end - INTERVAL 30 DAY AND r.ts < w.window_end
    GROUP BY 1, 2, 3
), nv AS (
    SELECT sensor_id, window_end,
           sqrt(avg((value - naive) ^ 2)) AS naive_val_rmse, avg(abs(value - naive)) AS naive_val_mae
    FROM (SELECT *, lag(value, 24) OVER (PARTITION BY sensor_id, window_end ORDER BY time_bucket) AS naive FROM wh)
    WHERE naive IS NOT NULL GROUP BY 1, 2
), j AS (
    SELECT m.sensor_id, m.forecast_horizon_hours, m.version_id, m.val_rmse, m.val_mae,
           nv.naive_val_rmse, nv.naive_val_mae
    FROM model_registry m LEFT JOIN nv ON nv.sensor_id = m.sensor_id AND nv.window_end = m.last_trained_at AT TIME ZONE 'UTC'
    WHERE m.forecast_horizon_hours <= 24
)
SELECT *,
  CASE WHEN val_rmse IS NOT NULL AND naive_val_rmse IS NOT NULL AND naive_val_rmse <> 0 THEN 100 * (naive_val_rmse - val_rmse) / abs(naive_val_rmse) END AS improvement_rmse,
  CASE WHEN val_rmse IS NOT NULL AND naive_val_rmse IS NOT NULL AND naive_val_rmse <> 0 THEN 1 - val_rmse / naive_val_rmse END AS skill_rmse,
  CASE WHEN val_rmse IS NULL OR naive_val_rmse IS NULL THEN NULL WHEN val_rmse < naive_val_rmse THEN 'better' WHEN val_rmse > naive_val_rmse THEN 'worse' ELSE 'equal' END AS better_rmse,
  CASE WHEN val_mae IS NOT NULL AND naive_val_mae IS NOT NULL AND naive_val_mae <> 0 THEN 100 * (naive_val_mae - val_mae) / abs(naive_val_mae) END AS improvement_mae,
  CASE WHEN val_mae IS NOT NULL AND naive_val_mae IS NOT NULL AND naive_val_mae <> 0 THEN 1 - val_mae / naive_val_mae END AS skill_mae,
  CASE WHEN val_mae IS NULL OR naive_val_mae IS NULL THEN NULL WHEN val_mae < naive_val_mae THEN 'better' WHEN val_mae > naive_val_mae THEN 'worse' ELSE 'equal' END AS better_mae
FROM j
