SELECT CAST(trunc((lon + 180::DOUBLE) / 0.1::DOUBLE) AS INTEGER) AS x, CAST(trunc((lat + 90::DOUBLE) / 0.1::DOUBLE) AS INTEGER) AS y, count(*)::BIGINT AS visits, count(DISTINCT mmsi)::BIGINT AS vessels
FROM ais_history WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND NOT (lon::VARCHAR IN ('nan', '-nan')) AND NOT (lat::VARCHAR IN ('nan', '-nan')) GROUP BY ALL
