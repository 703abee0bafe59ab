SELECT p.capture_id, p.seq, f.seq AS fix_seq, ts_sec * 1000 - recv_ms AS age_ms,
       f.lat, f.lon, f.alt, f.heading
FROM packets p
LEFT JOIN fixes f
       ON f.capture_id = p.capture_id AND recv_ms BETWEEN ts_sec * 1000 - 2000 AND ts_sec * 1000
QUALIFY row_number() OVER (PARTITION BY p.capture_id, p.seq ORDER BY recv_ms DESC, f.seq DESC) = 1
