WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
),
w AS (SELECT mmsi, make_timestamp(epoch_us(t) // 10000000 * 10000000) AS window_start, avg(CASE WHEN (speed::VARCHAR IN ('nan', '-nan')) THEN 0::DOUBLE ELSE speed END) AS avg_speed FROM r GROUP BY ALL),
l AS (SELECT mmsi::BIGINT AS mmsi, arg_max(avg_speed, window_start)::FLOAT AS speed, max(window_start) AS written_at FROM w GROUP BY mmsi)
SELECT mmsi, speed, make_timestamp(epoch_us(written_at)) AS written_at FROM speed_latest WHERE mmsi NOT IN (SELECT mmsi FROM l)
UNION ALL SELECT mmsi, speed, written_at FROM l
