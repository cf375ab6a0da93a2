WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
),
s AS (
    SELECT *, unnest([make_timestamp(epoch_us(t) // 5000000 * 5000000),
                      make_timestamp(epoch_us(t) // 5000000 * 5000000 - 5000000)]) AS window_start FROM r
)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end,
       count(*) FILTER (WHERE lon BETWEEN 3.3615::DOUBLE AND 16.505853::DOUBLE AND lat BETWEEN 53.964367::DOUBLE AND 59.24544::DOUBLE AND t BETWEEN TIMESTAMPTZ '2011-03-03 00:00:00+00' AND TIMESTAMPTZ '2011-03-03 06:00:00+00')::BIGINT AS n
FROM s GROUP BY ALL
