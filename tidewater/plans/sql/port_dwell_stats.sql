WITH r AS (
    SELECT * FROM ais_reports
    WHERE t IS NOT NULL AND mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
      AND speed IS NOT NULL AND course IS NOT NULL
),
k AS (
    SELECT r.report_id, r.mmsi, r.t, p.port_id,
           r.lon BETWEEN p.lon_min AND p.lon_max AND r.lat BETWEEN p.lat_min AND p.lat_max AS ins
    FROM r CROSS JOIN ports p WHERE NOT (r.lon::VARCHAR IN ('nan', '-nan')) AND NOT (r.lat::VARCHAR IN ('nan', '-nan'))
),
s AS (SELECT *, lag(ins) OVER (PARTITION BY mmsi, port_id ORDER BY t, report_id) AS pins FROM k),
ev AS (SELECT report_id, mmsi, port_id, t, CASE WHEN ins THEN 'arrive' ELSE 'depart' END AS kind FROM s WHERE pins IS NOT NULL AND pins <> ins),
st AS (SELECT mmsi, port_id, kind, t, lead(kind) OVER w AS nk, lead(t) OVER w AS nt FROM ev WINDOW w AS (PARTITION BY mmsi, port_id ORDER BY t, report_id)),
stays AS (
    SELECT mmsi, port_id, t AS arrive_t, CASE WHEN nk = 'depart' THEN nt END AS depart_t,
           CASE WHEN nk = 'depart' THEN (epoch(nt) - epoch(t))::BIGINT END AS seconds
    FROM st WHERE kind = 'arrive'
)
SELECT p.port_id, regexp_replace(p.name, '^[ \t]+|[ \t]+$', '', 'g') AS name,
       count(s.seconds)::BIGINT AS stays, count(DISTINCT s.mmsi)::BIGINT AS vessels,
       avg(s.seconds)::DOUBLE AS mean_s, max(s.seconds)::BIGINT AS max_s
FROM ports p LEFT JOIN (SELECT * FROM stays WHERE depart_t IS NOT NULL) s ON p.port_id = s.port_id
GROUP BY p.port_id, p.name
