WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY seq) AS n FROM usable_fixes
),
moves AS (
    SELECT a.capture_id, a.n, steps, b.seq, b.recv_ms - a.recv_ms AS elapsed_ms,
           12742000 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat))
               * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2)) AS distance_m,
           distance_m <= 50 * greatest(1, elapsed_ms / 1000) AS possible
    FROM (SELECT *, unnest([1, 2]) AS steps FROM numbered) a
    JOIN numbered b ON b.capture_id = a.capture_id AND b.n = a.n + steps
)
SELECT m.capture_id, m.seq, m.distance_m, m.elapsed_ms, coalesce(direct.possible, false) AS spike
FROM moves m
LEFT JOIN moves direct ON direct.capture_id = m.capture_id AND direct.n = m.n AND direct.steps = 2
WHERE m.steps = 1 AND NOT m.possible
