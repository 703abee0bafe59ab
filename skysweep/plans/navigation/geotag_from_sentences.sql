SELECT p.capture_id, p.seq, f.seq AS fix_seq, f.lat, f.lon, f.alt, f.heading
FROM valid_packets p
LEFT JOIN usable_sentence_fixes f
       ON f.capture_id = p.capture_id AND p.ts_sec - f.ts_sec BETWEEN 0 AND 2
WHERE p.capture_id IN (SELECT capture_id FROM nmea_lines)
QUALIFY row_number() OVER (PARTITION BY p.capture_id, p.seq ORDER BY f.ts_sec DESC, f.seq DESC) = 1
