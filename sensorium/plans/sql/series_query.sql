-- Three requests: the last week smoothed and interpolated, the last quarter carried forward, the year by month.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
), week AS (
    SELECT sensor_id, time_bucket(INTERVAL 6 HOUR, ts, TIMESTAMP '2000-01-03') AS bucket, count(*) AS n, avg(value) AS v
    FROM r WHERE ts >= TIMESTAMP '2024-12-25' AND ts < TIMESTAMP '2025-01-01' GROUP BY 1, 2
), week_grid AS (
    SELECT s.sensor_id, g.bucket, w.n, w.v
    FROM (SELECT DISTINCT sensor_id FROM week) s
    CROSS JOIN (SELECT unnest(generate_series(TIMESTAMP '2024-12-25', TIMESTAMP '2024-12-31 18:00', INTERVAL 6 HOUR)) AS bucket) g
    LEFT JOIN week w ON w.sensor_id = s.sensor_id AND w.bucket = g.bucket
), week_ends AS (
    SELECT *, last_value(CASE WHEN v IS NOT NULL THEN {'t': epoch(bucket), 'v': v} END IGNORE NULLS)
                  OVER (PARTITION BY sensor_id ORDER BY bucket ROWS UNBOUNDED PRECEDING) AS b,
              first_value(CASE WHEN v IS NOT NULL THEN {'t': epoch(bucket), 'v': v} END IGNORE NULLS)
                  OVER (PARTITION BY sensor_id ORDER BY bucket ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS a
    FROM week_grid
), week_filled AS (
    SELECT sensor_id, bucket, n, coalesce(v, b.v + (a.v - b.v) * (epoch(bucket) - b.t) / (a.t - b.t)) AS v FROM week_ends
), quarter AS (
    SELECT sensor_id, date_trunc('day', ts) AS bucket, count(*) AS n, max(value) AS v
    FROM r WHERE ts >= TIMESTAMP '2024-10-01' AND ts < TIMESTAMP '2025-01-01' GROUP BY 1, 2
), quarter_grid AS (
    SELECT s.sensor_id, g.bucket, q.n, q.v
    FROM (SELECT DISTINCT sensor_id FROM quarter) s
    CROSS JOIN (SELECT unnest(generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS bucket) g
    LEFT JOIN quarter q ON q.sensor_id = s.sensor_id AND q.bucket = g.bucket
), answers AS (
    SELECT 'week' AS request, sensor_id, bucket, n,
           avg(v) OVER (PARTITION BY sensor_id ORDER BY bucket ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS v
    FROM week_filled
    UNION ALL
    SELECT 'quarter', sensor_id, bucket, n,
           last_value(v IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY bucket ROWS UNBOUNDED PRECEDING)
    FROM quarter_grid
    UNION ALL
    SELECT 'year', sensor_id, date_trunc('month', ts), count(*), min(value)
    FROM r WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2025-01-01' GROUP BY 2, 3
)
SELECT request, sensor_id, bucket AT TIME ZONE 'UTC' AS time_bucket, n AS count, v AS aggregated_value, unit
FROM answers JOIN sensors USING (sensor_id)
