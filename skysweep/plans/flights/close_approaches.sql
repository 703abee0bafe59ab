WITH positions AS (
    SELECT *, floor(recv_ms / 1000)::BIGINT AS ts_sec
    FROM usable_fixes
    QUALIFY row_number() OVER (PARTITION BY capture_id, ts_sec ORDER BY seq DESC) = 1
),
pairs AS (
    SELECT a.capture_id AS capture_a, b.capture_id AS capture_b, ts_sec,
           12742000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat))
               * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2)) AS metres
    FROM positions a JOIN positions b USING (ts_sec)
    WHERE a.capture_id < b.capture_id AND least(a.relative_alt, b.relative_alt) >= 2000
      AND abs(a.relative_alt - b.relative_alt) <= 15000
)
SELECT capture_a, capture_b, count(*) AS seconds, min(ts_sec) AS first_ts, max(ts_sec) AS last_ts,
       min(metres) AS min_distance_m
FROM pairs
WHERE metres <= 50
GROUP BY ALL
