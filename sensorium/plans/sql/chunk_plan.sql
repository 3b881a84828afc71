-- Four-day request slices per sensor of every station with work.
WITH w AS (
    SELECT box_id,
           coalesce(last_data_fetched AT TIME ZONE 'UTC',
                    CASE WHEN last_measurement_at IS NOT NULL THEN least(last_measurement_at AT TIME ZONE 'UTC', TIMESTAMP '2025-01-01') END - INTERVAL 365 DAY) AS window_from,
           CASE WHEN last_measurement_at IS NOT NULL THEN least(last_measurement_at AT TIME ZONE 'UTC', TIMESTAMP '2025-01-01') END AS window_to
    FROM stations
), s AS (
    SELECT box_id, window_to, unnest(generate_series(window_from, window_to - INTERVAL 1 MICROSECOND, INTERVAL 4 DAY)) AS chunk_from
    FROM w WHERE window_from < window_to
)
SELECT s.box_id, se.sensor_id, s.chunk_from, least(s.chunk_from + INTERVAL 4 DAY, s.window_to) AS chunk_to
FROM s JOIN sensors se ON se.box_id = s.box_id
