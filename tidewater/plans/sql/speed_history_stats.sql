SELECT mmsi, count(*)::BIGINT AS n, avg(speed) AS mean_speed, CASE WHEN count(*) >= 2 THEN stddev_samp(speed) END AS sd_speed
FROM ais_history WHERE t IS NOT NULL AND mmsi IS NOT NULL AND speed IS NOT NULL AND NOT (speed::VARCHAR IN ('nan', '-nan')) GROUP BY mmsi
