-- Stored type codes per station with their canonical codes.
SELECT box_id, sensor_type,
       nullif(translate(regexp_replace(sensor_type, '[\s\pZ\x0B\x{85}]', '', 'g'),
                        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS canonical_type,
       count(*) AS sensor_count
FROM sensors GROUP BY box_id, sensor_type
