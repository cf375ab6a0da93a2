WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
),
s AS (
    SELECT report_id, mmsi, t, lon BETWEEN 3.3615::DOUBLE AND 16.505853::DOUBLE AND lat BETWEEN 53.964367::DOUBLE AND 59.24544::DOUBLE AS ins, (NOT (lon::VARCHAR IN ('nan', '-nan')) AND NOT (lat::VARCHAR IN ('nan', '-nan')) AND (lat < 53.964367::DOUBLE OR lat > 59.24544::DOUBLE OR lon < 3.3615::DOUBLE OR lon > 16.505853::DOUBLE)) AS outs,
           lead(report_id) OVER w AS nid, lead(t) OVER w AS nt,
           lead(lon BETWEEN 3.3615::DOUBLE AND 16.505853::DOUBLE AND lat BETWEEN 53.964367::DOUBLE AND 59.24544::DOUBLE) OVER w AS nins, lead((NOT (lon::VARCHAR IN ('nan', '-nan')) AND NOT (lat::VARCHAR IN ('nan', '-nan')) AND (lat < 53.964367::DOUBLE OR lat > 59.24544::DOUBLE OR lon < 3.3615::DOUBLE OR lon > 16.505853::DOUBLE))) OVER w AS nouts
    FROM r WINDOW w AS (PARTITION BY mmsi ORDER BY t, report_id)
),
ev AS (
    SELECT report_id, mmsi, t, 'arrived' AS kind FROM s WHERE ins AND nins AND nt < t + INTERVAL 10 MINUTE
    UNION ALL
    SELECT nid, mmsi, nt, 'departed' FROM s WHERE ins AND nouts AND nt < t + INTERVAL 10 MINUTE
)
SELECT report_id, mmsi, t FROM ev WHERE kind = 'arrived'
