WITH legend AS (
    SELECT capture_id, label, min(ts_sec) AS first_ts FROM report GROUP BY ALL
),
seconds AS (
    SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY ts_sec) AS record_no
    FROM (SELECT DISTINCT * EXCLUDE (label, signal) FROM report)
)
SELECT capture_id, record_no, s.date, s.time, s.latitude, s.longitude, s.altitude, s.heading,
       string_agg(coalesce(r.signal || '.0', ''), ',' ORDER BY first_ts, label) AS cells
FROM seconds s
JOIN legend USING (capture_id)
LEFT JOIN report r USING (capture_id, ts_sec, label)
GROUP BY ALL
UNION ALL BY NAME
SELECT capture_id, 0 AS record_no,
       string_agg(CASE WHEN regexp_matches(label, '[,"\r\n]')
                       THEN '"' || replace(label, '"', '""') || '"' ELSE label END,
                  ',' ORDER BY first_ts, label) AS cells
FROM legend
GROUP BY capture_id
