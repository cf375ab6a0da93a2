WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
)
SELECT make_timestamp(epoch_us(t) // 10000000 * 10000000) AS window_start, make_timestamp(epoch_us(t) // 10000000 * 10000000) + INTERVAL 10 SECOND AS window_end, count(DISTINCT mmsi)::BIGINT AS vessels
FROM r WHERE lon BETWEEN 3.3615::DOUBLE AND 16.505853::DOUBLE AND lat BETWEEN 53.964367::DOUBLE AND 59.24544::DOUBLE GROUP BY ALL
