WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
)
SELECT p.port_id, make_timestamp(epoch_us(t) // 86400000000 * 86400000000) AS day, count(DISTINCT r.mmsi)::BIGINT AS vessels, count(*)::BIGINT AS points
FROM r JOIN ports p ON r.lon BETWEEN p.lon_min AND p.lon_max AND r.lat BETWEEN p.lat_min AND p.lat_max
GROUP BY ALL
