WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
),
s AS (
    SELECT mmsi, report_id, t, lead(t) OVER (PARTITION BY mmsi ORDER BY t, report_id) AS nt FROM r
)
SELECT mmsi, report_id, t AS gap_start, nt AS gap_end, (epoch_us(nt) - epoch_us(t)) // 1000000 AS seconds
FROM s WHERE nt IS NOT NULL AND (epoch_us(nt) - epoch_us(t)) // 1000000 > 600
