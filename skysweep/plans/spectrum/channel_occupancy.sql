SELECT site_id, ['channel', 'band', 'site'][1 + grouping(band) + grouping(channel)] AS level,
       band, channel, count(*) AS packets, count(DISTINCT sourcemac) AS transmitters,
       count(DISTINCT (capture_id, ts_sec)) AS active_seconds,
       active_seconds / max(active_seconds) OVER (PARTITION BY site_id) AS occupancy
FROM (SELECT * REPLACE (coalesce(band, 'unknown') AS band) FROM valid_packets)
JOIN captures USING (capture_id)
WHERE site_id IS NOT NULL
GROUP BY site_id, ROLLUP (band, channel)
