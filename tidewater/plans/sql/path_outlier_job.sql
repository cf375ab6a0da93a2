WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
),
v AS (SELECT CAST(trunc((lon + 180::DOUBLE) / 0.1::DOUBLE) AS INTEGER) AS x, CAST(trunc((lat + 90::DOUBLE) / 0.1::DOUBLE) AS INTEGER) AS y, count(*) AS visits FROM ais_history WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND NOT (lon::VARCHAR IN ('nan', '-nan')) AND NOT (lat::VARCHAR IN ('nan', '-nan')) GROUP BY ALL),
c AS (SELECT report_id, mmsi, CAST(trunc((lon + 180::DOUBLE) / 0.1::DOUBLE) AS INTEGER) AS x, CAST(trunc((lat + 90::DOUBLE) / 0.1::DOUBLE) AS INTEGER) AS y FROM r WHERE NOT (lon::VARCHAR IN ('nan', '-nan')) AND NOT (lat::VARCHAR IN ('nan', '-nan')))
SELECT c.report_id, c.mmsi, c.x, c.y, coalesce(v.visits, 0)::BIGINT AS visits
FROM c LEFT JOIN v ON c.x = v.x AND c.y = v.y WHERE coalesce(v.visits, 0) < 5
