-- For each packet with a stored position, the first way to read it that agrees with its fix:
-- once by telemetry, and once by the sentence log.
WITH witnessed AS (
    SELECT 'telemetry' AS witness, capture_id, seq, recv_ms, lat, lon FROM usable_fixes
    UNION ALL
    SELECT 'sentences', capture_id, seq, ts_sec * 1000, lat, lon FROM usable_sentence_fixes
),
tagged AS (
    SELECT p.capture_id, p.witness, f.lat AS y, f.lon AS x,
           [{name: 'times_60', lat: p.lat * 60, lon: p.lon * 60},
            {name: 'hundreds', lat: p.lat * 60,
             lon: 100 * trunc(p.lon) + 60 * (p.lon - trunc(p.lon))},
            {name: 'degrees', lat: p.lat, lon: p.lon}] AS decodings
    FROM (SELECT *, unnest(['telemetry', 'sentences']) AS witness FROM clean_packets) p
    LEFT JOIN witnessed f
           ON f.capture_id = p.capture_id AND f.witness = p.witness
          AND recv_ms BETWEEN ts_sec * 1000 - 2000 AND ts_sec * 1000
    WHERE ts_sec IS NOT NULL AND abs(p.lat) + abs(p.lon) > 0
    QUALIFY row_number() OVER (PARTITION BY p.capture_id, p.seq, p.witness
                               ORDER BY recv_ms DESC, f.seq DESC) = 1
),
readings AS (
    SELECT capture_id, witness, y,
           [d.name FOR d IN [e FOR e IN decodings IF abs(e.lat) <= 90 AND abs(e.lon) <= 180]
            IF 12742000 * asin(sqrt(sin(radians(d.lat - y) / 2) ^ 2
                   + cos(radians(d.lat)) * cos(radians(y)) * sin(radians(d.lon - x) / 2) ^ 2)) <= 50
           ] AS fitting
    FROM tagged
)
SELECT capture_id, witness, if(y IS NULL, 'no_fix', coalesce(fitting[1], 'mismatch')) AS reading
FROM readings
