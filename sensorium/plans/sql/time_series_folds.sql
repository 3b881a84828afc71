-- Three expanding-window folds per sensor.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
), s AS (
    SELECT sensor_id, date_trunc('hour', ts) AS time_bucket, avg(value) AS value
    FROM r
    WHERE ts >= TIMESTAMP '2025-01-01' - INTERVAL 112 DAY AND ts < TIMESTAMP '2025-01-01'
    GROUP BY 1, 2
), p AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY time_bucket) - 1 AS pos,
           count(*) OVER (PARTITION BY sensor_id) AS n
    FROM s
), f AS (
    SELECT p.*, CAST(k.fold AS INTEGER) AS fold, n // 4 AS m FROM p CROSS JOIN range(0, 3) k(fold)
)
SELECT sensor_id, fold, time_bucket,
       CASE WHEN pos < n - (3 - fold) * m THEN 'train' ELSE 'test' END AS role
FROM f
WHERE m > 0 AND pos < n - (2 - fold) * m
