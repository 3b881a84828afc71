-- Last-week overview per known sensor: counts, means, slope per hour and rolling anomalies.
WITH r AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value)
    GROUP BY 1, 2
), b AS (
    SELECT sensor_id,
           CASE WHEN ts >= TIMESTAMP '2024-12-25' AND ts < TIMESTAMP '2025-01-01' THEN 'now'
                WHEN ts >= TIMESTAMP '2024-12-18' AND ts < TIMESTAMP '2024-12-25' THEN 'before' END AS period,
           date_trunc('hour', ts) AS time_bucket, avg(value) AS value, count(*) AS cnt
    FROM r GROUP BY 1, 2, 3
), n AS (
    SELECT *, avg(value) OVER f AS rm, stddev_samp(value) OVER f AS rs
    FROM b WHERE period = 'now'
    WINDOW f AS (PARTITION BY sensor_id ORDER BY time_bucket ROWS BETWEEN 10 PRECEDING AND 9 FOLLOWING)
), a AS (
    SELECT sensor_id, sum(cnt) AS reading_count, count(*) AS hours, avg(value) AS mean_now,
           CASE WHEN count(*) >= 2 THEN regr_slope(value, epoch(time_bucket) / 3600.0) END AS slope,
           count(*) FILTER (WHERE abs(value - rm) > 2 * rs) AS anomalies
    FROM n GROUP BY 1
), p AS (
    SELECT sensor_id, avg(value) AS mean_before FROM b WHERE period = 'before' GROUP BY 1
)
SELECT a.sensor_id, s.unit, CAST(a.reading_count AS BIGINT) AS reading_count, a.hours, a.mean_now,
       p.mean_before, a.slope, a.anomalies
FROM a JOIN sensors s USING (sensor_id) LEFT JOIN p USING (sensor_id)
