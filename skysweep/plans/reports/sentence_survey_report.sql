WITH placed AS (
    SELECT s.capture_id, s.ts_sec, lat, lon, alt, heading AS hdg
    FROM (SELECT DISTINCT capture_id, ts_sec FROM valid_packets) s
    LEFT JOIN usable_sentence_fixes f
           ON f.capture_id = s.capture_id AND s.ts_sec - f.ts_sec BETWEEN 0 AND 2
    QUALIFY row_number() OVER (PARTITION BY s.capture_id, s.ts_sec
                               ORDER BY f.ts_sec DESC, f.seq DESC) = 1
),
filled AS (
    SELECT capture_id, ts_sec,
           last_value(lat IGNORE NULLS) OVER so_far AS latitude,
           last_value(lon IGNORE NULLS) OVER so_far AS longitude,
           last_value(alt IGNORE NULLS) OVER so_far AS altitude,
           last_value(hdg IGNORE NULLS) OVER so_far AS heading
    FROM placed
    WINDOW so_far AS (PARTITION BY capture_id ORDER BY ts_sec)
)
SELECT capture_id, ts_sec, label, date, time, f.latitude, f.longitude, f.altitude, f.heading, signal
FROM report JOIN filled f USING (capture_id, ts_sec)
