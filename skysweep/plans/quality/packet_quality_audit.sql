WITH arrivals AS (
    SELECT *,
           row_number() OVER (PARTITION BY capture_id, ts_sec, sourcemac, frequency, signal,
                                           lat, lon, alt, heading) AS copy_no,
           max(ts_sec) OVER (PARTITION BY capture_id ORDER BY seq) - ts_sec AS delay
    FROM clean_packets
)
SELECT capture_id, count(started_at) > 0 AS listed, count(seq) AS total,
       count(seq) - count(ts_sec) AS no_time,
       count(seq) - count(sourcemac) AS no_mac,
       count(seq) - count(*) FILTER (signal < 0) AS no_signal,
       count(seq) - count(band) AS no_channel,
       count(seq) - count(*) FILTER (abs(lat * 60) <= 90 AND abs(lon * 60) <= 180
                                     AND NOT (lat = 0 AND lon = 0)) AS no_position,
       count(*) FILTER (copy_no > 1) AS repeated,
       count(*) FILTER (delay > 0) AS late,
       coalesce(max(delay), 0) AS max_delay_s
FROM arrivals FULL JOIN captures USING (capture_id)
GROUP BY capture_id
