-- Thirty equal-width bins of hourly means between each sensor's min and max.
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
), b AS (
    SELECT sensor_id, min(value) AS lo, max(value) AS hi, count(*) AS n FROM s GROUP BY 1
), g AS (
    SELECT s.sensor_id, s.value, b.lo, (b.hi - b.lo) / 30 AS width,
           CAST(floor((s.value - b.lo) / ((b.hi - b.lo) / 30)) AS INTEGER) + 1 AS guess
    FROM s JOIN b USING (sensor_id) WHERE b.hi > b.lo
), c AS (
    SELECT sensor_id, least(30, guess - CAST(value < lo + (guess - 1) * width AS INTEGER)
                                + CAST(value >= lo + guess * width AS INTEGER)) AS bin, count(*) AS cnt
    FROM g GROUP BY 1, 2
)
SELECT b.sensor_id, CAST(k.bin AS INTEGER) AS bin, b.lo + (k.bin - 1) * ((b.hi - b.lo) / 30) AS lower,
       b.lo + k.bin * ((b.hi - b.lo) / 30) AS upper, coalesce(c.cnt, 0) AS count
FROM b CROSS JOIN range(1, 31) k(bin)
LEFT JOIN c ON c.sensor_id = b.sensor_id AND c.bin = k.bin
WHERE b.hi > b.lo
UNION ALL
SELECT sensor_id, 1, lo, lo, n FROM b WHERE b.hi = b.lo
