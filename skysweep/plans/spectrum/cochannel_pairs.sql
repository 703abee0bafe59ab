WITH covers AS (
    SELECT site_id, cell_y, cell_x, sourcemac, frequency, max(signal) AS peak
    FROM site_samples
    WHERE band IS NOT NULL AND sourcemac <> '00:00:00:00:00:00'
    GROUP BY ALL
    HAVING peak >= -75
)
SELECT site_id, a.sourcemac AS mac_a, a.frequency AS frequency_a,
       b.sourcemac AS mac_b, b.frequency AS frequency_b,
       count(*) AS shared_cells, max(least(a.peak, b.peak)) AS worst_dbm
FROM covers a JOIN covers b USING (site_id, cell_y, cell_x)
WHERE a.sourcemac < b.sourcemac AND abs(a.frequency - b.frequency) < 20000
GROUP BY ALL
