WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
),
k AS (
    SELECT report_id, mmsi, t, lon BETWEEN 3.3615::DOUBLE AND 16.505853::DOUBLE AND lat BETWEEN 53.964367::DOUBLE AND 59.24544::DOUBLE AS ins FROM r WHERE NOT (lon::VARCHAR IN ('nan', '-nan')) AND NOT (lat::VARCHAR IN ('nan', '-nan'))
),
s AS (SELECT *, lag(ins) OVER (PARTITION BY mmsi ORDER BY t, report_id) AS pins FROM k),
ev AS (SELECT report_id, mmsi, t, CASE WHEN ins THEN 'arrive' ELSE 'depart' END AS kind FROM s WHERE pins IS NOT NULL AND pins <> ins)
SELECT report_id, mmsi, t, kind FROM ev
