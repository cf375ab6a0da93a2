WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
)
SELECT mmsi, make_timestamp(epoch_us(t) // 86400000000 * 86400000000) AS window_start, count(*)::BIGINT AS n,
       list(struct_pack(t := make_timestamp(epoch_us(t)), lon := lon, lat := lat) ORDER BY t, report_id) AS points
FROM r GROUP BY ALL
