WITH instants AS (
    SELECT capture_id, recv_ms,
           arg_min({lat: lat, lon: lon, alt: alt}, seq) AS opening,
           arg_max({lat: lat, lon: lon, alt: alt}, seq) AS closing
    FROM usable_fixes
    GROUP BY ALL
),
around AS (
    SELECT p.capture_id, p.seq, l.recv_ms - e.recv_ms AS gap_ms, e.closing AS a, l.opening AS b,
           CASE WHEN gap_ms <= 5000 THEN (t - e.recv_ms) / gap_ms END AS along
    FROM (SELECT *, ts_sec * 1000 + 500 AS t FROM valid_packets) p
    ASOF LEFT JOIN instants e ON e.capture_id = p.capture_id AND e.recv_ms <= t
    ASOF LEFT JOIN instants l ON l.capture_id = p.capture_id AND l.recv_ms > t
)
SELECT capture_id, seq, gap_ms, a.lat + along * (b.lat - a.lat) AS lat,
       a.lon + along * (b.lon - a.lon) AS lon, a.alt + along * (b.alt - a.alt) AS alt
FROM around
