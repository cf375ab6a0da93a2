WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
)
SELECT mmsi, avg(CASE WHEN (speed::VARCHAR IN ('nan', '-nan')) THEN 0::DOUBLE ELSE speed END) AS avg_speed FROM r GROUP BY mmsi
