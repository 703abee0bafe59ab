WITH measured AS (
    SELECT site_id, sourcemac, cell_y, cell_x, avg(signal) AS dbm FROM site_samples GROUP BY ALL
),
estimated AS (
    SELECT site_id, sourcemac, cell_y + dy AS cell_y, cell_x + dx AS cell_x,
           sum(dbm / (dy * dy + dx * dx)) / sum(1 / (dy * dy + dx * dx)) AS dbm,
           count(*)::INTEGER AS sources
    FROM measured, range(-2, 3) y(dy), range(-2, 3) x(dx)
    WHERE dy <> 0 OR dx <> 0
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT *, 0 AS sources FROM measured
UNION ALL
SELECT * FROM estimated ANTI JOIN measured USING (site_id, sourcemac, cell_y, cell_x)
