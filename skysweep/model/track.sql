-- The receiver's last known position in each second that has a valid packet.
SELECT capture_id, ts_sec,
       last_value(lat IGNORE NULLS) OVER so_far * 60 AS latitude,
       last_value(lon IGNORE NULLS) OVER so_far * 60 AS longitude,
       last_value(alt IGNORE NULLS) OVER so_far AS altitude,
       last_value(hdg IGNORE NULLS) OVER so_far AS heading,
       max(ts_sec) FILTER (lat IS NOT NULL) OVER so_far AS located_at
FROM (
    SELECT capture_id, ts_sec, arg_max(lat, seq) AS lat, arg_max(lon, seq) AS lon,
           arg_max(alt, seq) AS alt, arg_max(heading, seq) AS hdg
    FROM valid_packets
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY capture_id ORDER BY ts_sec)
