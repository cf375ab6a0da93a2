WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
),
p AS (
    SELECT report_id AS id, mmsi, lon, lat, t, epoch_us(t) / 1e6 AS ts,
           CAST(floor(epoch_us(t) / 1e6 / 12) AS BIGINT) AS bt
    FROM r WHERE NOT (lon::VARCHAR IN ('nan', '-nan')) AND NOT (lat::VARCHAR IN ('nan', '-nan'))
),
q AS (SELECT *, unnest([bt - 1, bt, bt + 1]) AS k FROM p),
pairs AS (
    SELECT a.id AS a_id, b.id AS b_id,
           sqrt(pow(b.lon - a.lon, 2) + pow(b.lat - a.lat, 2)) + abs(b.ts - a.ts) / 600::DOUBLE AS d
    FROM p a JOIN q b ON a.bt = b.k
    WHERE a.id <> b.id AND abs(a.lon - b.lon) <= 0.02::DOUBLE AND abs(a.lat - b.lat) <= 0.02::DOUBLE
),
nb AS (SELECT * FROM pairs WHERE d <= 0.02::DOUBLE),
core AS (
    SELECT a_id AS id, d AS core_d FROM (
        SELECT a_id, d, row_number() OVER (PARTITION BY a_id ORDER BY d, b_id) AS rn FROM nb) WHERE rn = 4
)
SELECT p.id AS report_id, core.core_d FROM p LEFT JOIN core ON p.id = core.id
