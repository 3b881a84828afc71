-- Next load window per station: from the cursor (or 365 days back) to the newest reading.
WITH w AS (
    SELECT box_id,
           coalesce(last_data_fetched AT TIME ZONE 'UTC',
                    CASE WHEN last_measurement_at IS NOT NULL THEN least(last_measurement_at AT TIME ZONE 'UTC', TIMESTAMP '2025-01-01') END - INTERVAL 365 DAY) AS window_from,
           CASE WHEN last_measurement_at IS NOT NULL THEN least(last_measurement_at AT TIME ZONE 'UTC', TIMESTAMP '2025-01-01') END AS window_to
    FROM stations
)
SELECT box_id, window_from, window_to,
       coalesce(window_from IS NOT NULL AND window_to IS NOT NULL AND window_from < window_to, false) AS has_work
FROM w
