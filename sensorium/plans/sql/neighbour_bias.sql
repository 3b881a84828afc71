-- Hourly difference of each thermometer from the median of all others within 250 km, by month.
WITH thermometers AS (
    SELECT s.sensor_id, s.box_id, i.latitude, i.longitude, i.timezone
    FROM sensors s JOIN sites i USING (box_id)
    WHERE trim(s.unit) IN ('°C', '℃', 'C')
      AND s.box_id NOT IN (SELECT box_id FROM stations WHERE exposure = 'indoor')
), readings AS (
    SELECT sensor_id, measurement_timestamp AT TIME ZONE 'UTC' AS ts, min(value) AS value
    FROM measurements
    WHERE isfinite(value) AND value <> -999
    GROUP BY 1, 2
), hourly AS (
    SELECT sensor_id, box_id, latitude, longitude, date_trunc('hour', ts) AS hour, avg(value) AS value
    FROM readings JOIN thermometers USING (sensor_id)
    GROUP BY 1, 2, 3, 4, 5
), differences AS (
    SELECT a.sensor_id, a.hour, a.value - median(b.value) AS difference
    FROM hourly a JOIN hourly b ON a.hour = b.hour AND a.box_id <> b.box_id
     AND 2 * 6371 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
         + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) <= 250
    GROUP BY 1, 2, a.value
)
SELECT sensor_id, CAST(date_trunc('month', hour) AS DATE) AS month, count(*) AS hours,
       avg(difference) AS bias, median(abs(difference)) AS spread
FROM differences
GROUP BY 1, 2
