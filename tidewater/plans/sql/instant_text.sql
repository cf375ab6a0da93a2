WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
)
SELECT report_id, 'POINT(' || CASE WHEN (lon::VARCHAR IN ('nan', '-nan')) THEN 'NaN' ELSE printf('%.6f', lon) END || ' ' || CASE WHEN (lat::VARCHAR IN ('nan', '-nan')) THEN 'NaN' ELSE printf('%.6f', lat) END || ')@' || strftime(make_timestamp(epoch_us(t)), '%Y-%m-%d %H:%M:%S.%g') AS txt FROM r
