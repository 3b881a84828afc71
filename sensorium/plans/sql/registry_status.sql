-- Model count, last training time and readiness per sensor.
SELECT s.sensor_id, coalesce(g.model_count, 0) AS model_count, g.last_trained_at,
       coalesce(g.model_count, 0) >= 1 AS ready
FROM (SELECT DISTINCT sensor_id FROM sensors) s
LEFT JOIN (SELECT sensor_id, count(*) AS model_count, max(last_trained_at) AT TIME ZONE 'UTC' AS last_trained_at
           FROM model_registry GROUP BY 1) g USING (sensor_id)
