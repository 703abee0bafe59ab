-- The peak of each series in each second, beside the receiver's position.
SELECT capture_id, ts_sec, label,
       epoch_ms(ts_sec * 1000)::DATE AS date,
       strftime(epoch_ms(ts_sec * 1000), '%H:%M:%S') AS time,
       latitude, longitude, altitude, heading, signal
FROM (SELECT capture_id, ts_sec, label, max(signal) AS signal FROM labelled GROUP BY ALL)
JOIN track USING (capture_id, ts_sec)
