-- Valid readings of known sensors in one canonical unit per quantity.
WITH r AS (
    SELECT sensor_id, measurement_timestamp, min(value) AS value
    FROM measurements WHERE isfinite(value) GROUP BY 1, 2
), u AS (
    SELECT sensor_id, replace(regexp_replace(min(unit), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), 'μ', 'µ') AS unit
    FROM sensors GROUP BY 1
)
SELECT sensor_id, measurement_timestamp,
       CASE unit WHEN 'Pa' THEN value / 100 WHEN 'm/s' THEN value * 3.6::DOUBLE ELSE value END AS value,
       CASE unit WHEN '℃' THEN '°C' WHEN 'C' THEN '°C' WHEN 'Pa' THEN 'hPa' WHEN 'm/s' THEN 'km/h'
            ELSE unit END AS unit
FROM r JOIN u USING (sensor_id)
