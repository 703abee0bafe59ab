WITH peaks AS (
    SELECT site_id, cell_y, cell_x, sourcemac, max(signal) AS peak, asset_id IS NOT NULL AS own
    FROM site_samples LEFT JOIN register USING (site_id, sourcemac)
    GROUP BY ALL
),
cells AS (
    SELECT site_id, cell_y, cell_x, count(*) FILTER (own AND peak >= -67) AS usable,
           list({mac: sourcemac, dbm: peak} ORDER BY peak DESC, sourcemac) FILTER (own) AS ranked
    FROM peaks
    GROUP BY ALL
)
SELECT site_id, cell_y, cell_x, ranked[1].mac AS best_mac, ranked[1].dbm AS best_dbm,
       ranked[2].mac AS second_mac, ranked[2].dbm AS second_dbm, usable
FROM cells
