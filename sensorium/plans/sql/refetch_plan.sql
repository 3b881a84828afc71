-- Four-day slices of every gap of over 24 hours before the cursors, from all single readings.
WITH s AS (
    SELECT DISTINCT box_id, sensor_id, last_data_fetched AS hi,
           greatest(created_at, last_data_fetched - to_hours(365 * 24)) AS lo
    FROM stations JOIN sensors USING (box_id) WHERE last_data_fetched IS NOT NULL
), m AS (
    SELECT box_id, sensor_id, lo AS mark FROM s WHERE lo < hi
    UNION SELECT box_id, sensor_id, hi FROM s WHERE lo < hi
    UNION SELECT box_id, sensor_id, measurement_timestamp FROM s JOIN measurements USING (sensor_id)
    WHERE lo < hi AND measurement_timestamp BETWEEN lo AND hi
), h AS (
    SELECT box_id, sensor_id, lag(mark) OVER (PARTITION BY box_id, sensor_id ORDER BY mark) AS hole_from,
           mark AS hole_to
    FROM m
)
SELECT box_id, sensor_id, hole_from, hole_to, hole_from + to_hours(96 * k) AS chunk_from,
       least(hole_from + to_hours(96 * (k + 1)), hole_to) AS chunk_to
FROM h CROSS JOIN (SELECT CAST(range AS INTEGER) AS k FROM range(0, 93))
WHERE hole_to > hole_from + to_hours(24) AND hole_from + to_hours(96 * k) < hole_to
