-- Climate per thermometer and month, by calendar days at the site.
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
), days AS (
    SELECT sensor_id, CAST((ts AT TIME ZONE 'UTC') AT TIME ZONE timezone AS DATE) AS day,
           avg(value) AS mean, min(value) AS low, max(value) AS high
    FROM readings JOIN thermometers USING (sensor_id)
    GROUP BY 1, 2
)
SELECT sensor_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS days,
       avg(mean) AS mean_value, min(low) AS min_value, max(high) AS max_value,
       count(*) FILTER (WHERE low < 0) AS frost_days, count(*) FILTER (WHERE high < 0) AS ice_days,
       count(*) FILTER (WHERE high >= 25) AS summer_days, count(*) FILTER (WHERE high >= 30) AS hot_days
FROM days
GROUP BY 1, 2
