WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
),
m AS (
    SELECT a.area_id, r.* FROM r JOIN watch_areas a
      ON r.lon BETWEEN a.lon_min AND a.lon_max AND r.lat BETWEEN a.lat_min AND a.lat_max AND r.t BETWEEN a.t_from AND a.t_to
)
SELECT a.area_id, count(DISTINCT m.mmsi)::BIGINT AS vessels, count(m.report_id)::BIGINT AS points
FROM watch_areas a LEFT JOIN m ON a.area_id = m.area_id GROUP BY a.area_id
