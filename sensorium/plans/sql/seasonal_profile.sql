-- Monthly box-plot statistics of hourly means per sensor.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
), s AS (
    SELECT sensor_id, date_trunc('hour', ts) AS time_bucket, avg(value) AS value
    FROM r
    WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2025-01-01'
    GROUP BY 1, 2
), g AS (
    SELECT sensor_id, CAST(month(time_bucket) AS INTEGER) AS grp, value FROM s
), q AS (
    SELECT sensor_id, grp, count(*) AS n, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM g GROUP BY 1, 2
)
SELECT q.sensor_id, q.grp, q.n, q.q1, q.median, q.q3,
       min(g.value) FILTER (WHERE g.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(g.value) FILTER (WHERE g.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
FROM q JOIN g USING (sensor_id, grp)
GROUP BY q.sensor_id, q.grp, q.n, q.q1, q.median, q.q3
