-- Registry after applying the newest successful fit per sensor and horizon.
WITH n AS (
    SELECT * FROM training_runs
    WHERE error IS NULL AND forecast_horizon_hours IS NOT NULL AND model_path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, forecast_horizon_hours
                               ORDER BY started_at DESC, run_id DESC, model_path DESC) = 1
)
SELECT coalesce(o.sensor_id, n.sensor_id) AS sensor_id,
       coalesce(o.forecast_horizon_hours, n.forecast_horizon_hours) AS forecast_horizon_hours,
       coalesce(o.model_name, 'forecast_model_h' || CAST(n.forecast_horizon_hours AS VARCHAR)) AS model_name,
       CASE WHEN n.sensor_id IS NOT NULL THEN n.model_path ELSE o.model_path END AS model_path,
       CAST(CASE WHEN n.sensor_id IS NOT NULL THEN coalesce(o.version_id, 0) + 1 ELSE o.version_id END AS INTEGER) AS version_id,
       CASE WHEN n.sensor_id IS NOT NULL THEN n.started_at ELSE o.last_trained_at END AT TIME ZONE 'UTC' AS last_trained_at,
       CASE WHEN n.sensor_id IS NOT NULL THEN n.training_duration_seconds ELSE o.training_duration_seconds END AS training_duration_seconds,
       CASE WHEN n.sensor_id IS NOT NULL THEN n.cv_mae ELSE o.val_mae END AS val_mae,
       CASE WHEN n.sensor_id IS NOT NULL THEN n.cv_rmse ELSE o.val_rmse END AS val_rmse,
       CASE WHEN n.sensor_id IS NOT NULL THEN n.cv_mape ELSE o.val_mape END AS val_mape,
       CASE WHEN n.sensor_id IS NOT NULL THEN n.cv_r2 ELSE o.val_r2 END AS val_r2
FROM model_registry o FULL OUTER JOIN n
  ON o.sensor_id = n.sensor_id AND o.forecast_horizon_hours = n.forecast_horizon_hours
