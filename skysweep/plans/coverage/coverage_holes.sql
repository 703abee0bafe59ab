WITH RECURSIVE weak AS (
    SELECT site_id, cell_y, cell_x, max(signal) FILTER (asset_id IS NOT NULL) AS best_dbm
    FROM site_samples LEFT JOIN register USING (site_id, sourcemac)
    GROUP BY ALL
    HAVING best_dbm IS NULL OR best_dbm < -67
),
reachable AS (
    SELECT site_id, cell_y, cell_x, best_dbm, cell_y AS y, cell_x AS x FROM weak
    UNION
    SELECT r.site_id, r.cell_y, r.cell_x, r.best_dbm, w.cell_y, w.cell_x
    FROM reachable r
    JOIN weak w ON w.site_id = r.site_id AND abs(w.cell_y - y) + abs(w.cell_x - x) = 1
)
SELECT site_id, cell_y, cell_x, min(y) AS hole_y, first(x ORDER BY y, x) AS hole_x,
       count(*) AS hole_cells, best_dbm
FROM reachable
GROUP BY ALL
