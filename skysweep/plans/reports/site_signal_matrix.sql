WITH legend AS (
    SELECT site_id, sourcemac, min(ts_sec) AS first_ts FROM site_samples GROUP BY ALL
),
peaks AS (
    SELECT site_id, cell_y, cell_x, sourcemac, max(signal) AS peak FROM site_samples GROUP BY ALL
)
SELECT site_id, cell_y, cell_x, count(peak)::INTEGER AS heard,
       list(peak ORDER BY first_ts, sourcemac) AS signals
FROM (SELECT DISTINCT site_id, cell_y, cell_x FROM peaks)
JOIN legend USING (site_id)
LEFT JOIN peaks USING (site_id, cell_y, cell_x, sourcemac)
GROUP BY ALL
