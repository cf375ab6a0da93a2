WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
      AND NOT (lon::VARCHAR IN ('nan', '-nan')) AND NOT (lat::VARCHAR IN ('nan', '-nan'))
),
s AS (
    SELECT mmsi, CAST(t AS DATE) AS day, t, lon, lat, speed,
           lag(lon) OVER w AS plon, lag(lat) OVER w AS plat
    FROM r WINDOW w AS (PARTITION BY mmsi, CAST(t AS DATE) ORDER BY t, report_id)
),
legs AS (
    SELECT *, CASE WHEN plon IS NOT NULL THEN CAST(round(2.0 * 6371.0088 * asin(least(1.0, sqrt(
              sin(radians(lat - plat) / 2.0) * sin(radians(lat - plat) / 2.0)
              + cos(radians(plat)) * cos(radians(lat)) * sin(radians(lon - plon) / 2.0) * sin(radians(lon - plon) / 2.0)
           ))) * 1e6) AS BIGINT) END AS leg_mm
    FROM s
),
g AS (
    SELECT mmsi, day, count(*)::BIGINT AS reports, coalesce(sum(leg_mm), 0) AS mm,
           (epoch_us(max(t)) - epoch_us(min(t))) // 1000000 AS duration_s,
           avg(CASE WHEN NOT (speed::VARCHAR IN ('nan', '-nan')) THEN speed END) AS reported_speed_kn
    FROM legs GROUP BY mmsi, day
)
SELECT mmsi, day, reports, mm::DOUBLE / 1e6 AS distance_km, duration_s,
       CASE WHEN duration_s > 0 THEN mm::DOUBLE / 1e6 / 1.852::DOUBLE * 3600.0::DOUBLE / duration_s::DOUBLE END AS implied_speed_kn,
       reported_speed_kn
FROM g
