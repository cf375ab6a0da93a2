WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
)
SELECT r.report_id, min(g.cell_id) AS cell_id
FROM r JOIN grid_cells g ON r.lat BETWEEN g.lat_min AND g.lat_max AND r.lon BETWEEN g.lon_min AND g.lon_max
GROUP BY r.report_id
