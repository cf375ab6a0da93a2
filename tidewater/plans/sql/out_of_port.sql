WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
)
SELECT report_id, mmsi, t FROM r WHERE (NOT (lon::VARCHAR IN ('nan', '-nan')) AND NOT (lat::VARCHAR IN ('nan', '-nan')) AND (lat < 53.964367::DOUBLE OR lat > 59.24544::DOUBLE OR lon < 3.3615::DOUBLE OR lon > 16.505853::DOUBLE))
