WITH legs AS (
    SELECT *,
           [12742000 * asin(sqrt(sin(radians(lat - p[1]) / 2) ^ 2
                + cos(radians(p[1])) * cos(radians(lat)) * sin(radians(lon - p[2]) / 2) ^ 2))
            FOR p IN anchors] AS metres
    FROM (
        SELECT *, [lag([lat, lon]) OVER flight, first([lat, lon]) OVER flight] AS anchors
        FROM flight_fixes
        WINDOW flight AS (PARTITION BY capture_id, flight_no ORDER BY seq)
    )
)
SELECT capture_id, flight_no, rig_id, arg_min(recv_ms, seq) AS start_ms,
       arg_max(recv_ms, seq) AS end_ms, count(*) AS fixes,
       coalesce(sum(metres[1]), 0) AS distance_m,
       max(metres[2]) AS range_m, max(alt) AS max_alt, median(speed) AS median_speed
FROM legs LEFT JOIN captures USING (capture_id)
GROUP BY ALL
