SELECT capture_id,
       row_number() OVER (PARTITION BY capture_id ORDER BY first_ts, label) AS column_no,
       label, first_ts
FROM (SELECT capture_id, label, min(ts_sec) AS first_ts FROM labelled GROUP BY ALL)
