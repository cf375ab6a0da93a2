WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
),
h AS (SELECT mmsi, count(*) AS n, avg(speed) AS m, stddev_samp(speed) AS sd FROM ais_history WHERE t IS NOT NULL AND mmsi IS NOT NULL AND speed IS NOT NULL AND NOT (speed::VARCHAR IN ('nan', '-nan')) GROUP BY mmsi)
SELECT r.report_id, r.mmsi, r.speed, (r.speed - h.m) / h.sd AS z
FROM r JOIN h ON r.mmsi = h.mmsi
WHERE NOT (r.speed::VARCHAR IN ('nan', '-nan')) AND h.n >= 2 AND h.sd > 0 AND abs((r.speed - h.m) / h.sd) > 3
