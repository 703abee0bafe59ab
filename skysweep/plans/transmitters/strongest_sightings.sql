WITH per_capture AS (
    SELECT * FROM samples
    QUALIFY row_number() OVER (PARTITION BY sourcemac, capture_id
                               ORDER BY signal DESC, ts_sec, seq) = 1
)
SELECT sourcemac,
       (row_number() OVER (PARTITION BY sourcemac
                           ORDER BY signal DESC, ts_sec, s.capture_id))::INTEGER AS place,
       s.capture_id, seq, ts_sec, signal, lat, lon, alt, coalesce(ssid, 'NaN') AS ssid
FROM per_capture s LEFT JOIN names n ON n.capture_id = s.capture_id AND devmac = sourcemac
QUALIFY place <= 3
