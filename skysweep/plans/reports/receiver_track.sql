WITH gaps AS (
    SELECT *, lead(ts_sec) OVER (PARTITION BY capture_id ORDER BY ts_sec) - ts_sec AS gap
    FROM track
)
SELECT capture_id, ts_sec + step AS ts_sec, step = 0 AS observed,
       latitude, longitude, altitude, heading, ts_sec + step - located_at AS age_s
FROM (SELECT *, unnest(range(CASE WHEN gap <= 60 THEN gap ELSE 1 END)) AS step FROM gaps)
