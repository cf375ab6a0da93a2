WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
)
SELECT report_id, CAST(trunc((lon + 180::DOUBLE) / 0.1::DOUBLE) AS INTEGER) AS x, CAST(trunc((lat + 90::DOUBLE) / 0.1::DOUBLE) AS INTEGER) AS y FROM r WHERE NOT (lon::VARCHAR IN ('nan', '-nan')) AND NOT (lat::VARCHAR IN ('nan', '-nan'))
