-- Sun elevation (sine) and azimuth (sine, cosine) per site and UTC hour of 2024,
-- from the almanac approximation with Bennett refraction at 1013.25 hPa and 12 C.
WITH h AS (
    SELECT s.box_id, s.latitude AS lat, s.longitude AS lon, t.time_bucket,
           epoch(t.time_bucket) / 86400.0 - 10957.5 AS n
    FROM sites s CROSS JOIN (SELECT range AS time_bucket
                             FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 HOUR)) t
), a AS (
    SELECT *, radians(357.528 + 0.9856003 * n) AS g FROM h
), b AS (
    SELECT *, radians(280.460 + 0.9856474 * n + 1.915 * sin(g) + 0.020 * sin(2 * g)) AS lam,
           radians(23.439 - 4e-7 * n) AS eps
    FROM a
), c AS (
    SELECT *, asin(sin(eps) * sin(lam)) AS dec, atan2(cos(eps) * sin(lam), cos(lam)) AS ra FROM b
), d AS (
    SELECT *, radians(280.46061837 + 360.98564736629 * n + lon) - ra AS ha, radians(lat) AS phi FROM c
), e AS (
    SELECT *, degrees(asin(sin(phi) * sin(dec) + cos(phi) * cos(dec) * cos(ha))) AS el,
           180 + degrees(atan2(sin(ha), cos(ha) * sin(phi) - tan(dec) * cos(phi))) AS az
    FROM d
), f AS (
    SELECT *, CASE WHEN el >= -0.83337
                   THEN el + (1013.25 / 1010.0) * (283.0 / 285.0) * 1.02 / (60 * tan(radians(el + 10.3 / (el + 5.11))))
                   ELSE el END AS app
    FROM e
)
SELECT box_id, time_bucket, sin(radians(app)) AS solar_elevation, sin(radians(az)) AS solar_azimuth_sin,
       cos(radians(az)) AS solar_azimuth_cos
FROM f
