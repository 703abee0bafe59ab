WITH judged AS (
    SELECT p.*,
           CASE WHEN ts_sec IS NULL THEN 'no_time'
                WHEN sourcemac IS NULL THEN 'no_mac'
                WHEN seq > min(seq) OVER (PARTITION BY capture_id, ts_sec, sourcemac, frequency,
                                                       signal, lat, lon, alt, heading) THEN 'repeat'
                WHEN EXISTS (SELECT 1 FROM valid_packets o
                             WHERE o.capture_id = duplicate_of AND o.ts_sec = p.ts_sec
                               AND o.sourcemac = p.sourcemac
                               AND o.frequency IS NOT DISTINCT FROM p.frequency
                               AND o.signal IS NOT DISTINCT FROM p.signal) THEN 'copy'
                ELSE 'kept' END AS outcome
    FROM clean_packets p LEFT JOIN capture_originals USING (capture_id)
),
cleaned AS (
    SELECT capture_id, seq, ts_sec,
           translate(sourcemac, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS sourcemac,
           CASE WHEN frequency BETWEEN 2400 AND 7125 THEN frequency * 1000
                WHEN frequency > 0 THEN frequency END AS frequency,
           if(signal < 0, signal, NULL) AS signal, t.lat, t.lon,
           if(j.lat = 0 AND j.lon = 0, NULL, alt) AS alt,
           if(j.lat = 0 AND j.lon = 0, NULL, heading) AS heading
    FROM judged j JOIN true_places t USING (capture_id, seq)
    WHERE outcome = 'kept'
)
SELECT *
FROM (SELECT capture_id, seq, outcome FROM judged) LEFT JOIN cleaned USING (capture_id, seq)
