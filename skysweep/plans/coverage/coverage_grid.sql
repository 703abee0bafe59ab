SELECT site_id, cell_y, cell_x, sourcemac, count(*) AS samples,
       count(DISTINCT capture_id) AS captures, max(signal) AS peak,
       median(signal)::DOUBLE AS median_dbm, 10 * log10(avg(10 ^ (signal / 10))) AS power_dbm,
       max(ts_sec) AS last_ts
FROM site_samples
GROUP BY ALL
