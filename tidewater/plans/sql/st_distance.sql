WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
),
s AS (
    SELECT report_id AS a_id, lon, lat, t,
           lead(report_id) OVER w AS b_id, lead(lon) OVER w AS nlon, lead(lat) OVER w AS nlat, lead(t) OVER w AS nt
    FROM r WINDOW w AS (PARTITION BY mmsi ORDER BY t, report_id)
)
SELECT a_id, b_id, sqrt(pow(nlon - lon, 2) + pow(nlat - lat, 2)) + abs(epoch_us(nt) - epoch_us(t)) / 1e6 / 600::DOUBLE AS d
FROM s WHERE b_id IS NOT NULL
