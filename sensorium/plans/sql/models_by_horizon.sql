-- Registered models with horizon up to 24, ranked by horizon per sensor.
SELECT sensor_id, forecast_horizon_hours,
       CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY forecast_horizon_hours, version_id) AS INTEGER) AS rank,
       model_name, model_path, version_id, last_trained_at AT TIME ZONE 'UTC' AS last_trained_at,
       training_duration_seconds, val_mae, val_rmse, val_mape, val_r2
FROM model_registry WHERE forecast_horizon_hours <= 24
QUALIFY rank <= 24
