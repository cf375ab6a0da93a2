WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
)
SELECT mmsi, make_timestamp(epoch_us(t) // 10000000 * 10000000) AS window_start, count(*)::BIGINT AS n, make_timestamp(epoch_us(min(t))) AS first_t, make_timestamp(epoch_us(max(t))) AS last_t FROM r GROUP BY ALL
