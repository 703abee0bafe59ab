WITH last_of_instant AS (
    SELECT * FROM fixes
    QUALIFY row_number() OVER (PARTITION BY capture_id, recv_ms ORDER BY seq DESC) = 1
)
SELECT r.capture_id, ts_sec, label, date, time,
       f.lat AS latitude, f.lon AS longitude, f.alt AS altitude, f.heading, signal
FROM report r
ASOF LEFT JOIN last_of_instant f ON f.capture_id = r.capture_id AND f.recv_ms <= ts_sec * 1000
