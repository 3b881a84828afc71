-- First page (100 rows) of stations in id order with positions.
SELECT box_id, name, exposure, model, current_location,
       last_measurement_at AT TIME ZONE 'UTC' AS last_measurement_at,
       last_data_fetched AT TIME ZONE 'UTC' AS last_data_fetched,
       created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at,
       CAST(row_number() OVER (ORDER BY box_id) AS INTEGER) AS position
FROM stations
QUALIFY position <= 100
