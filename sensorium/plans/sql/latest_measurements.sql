-- Each sensor's newest 1000 distinct stored readings, newest first.
WITH d AS (
    SELECT DISTINCT id, sensor_id, value, measurement_timestamp AT TIME ZONE 'UTC' AS ts
    FROM measurements
), k AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, id DESC, value DESC) AS rank
    FROM d
)
SELECT sensor_id, CAST(rank AS INTEGER) AS rank, id, value, ts AS measurement_timestamp
FROM k WHERE rank <= 1000
