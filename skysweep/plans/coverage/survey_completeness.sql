WITH boxes AS (
    SELECT site_id,
           range(floor(min(y1) * 4000)::BIGINT, ceil(max(y1) * 4000)::BIGINT + 1) AS ys,
           range(floor(min(x1) * 4000)::BIGINT, ceil(max(x1) * 4000)::BIGINT + 1) AS xs
    FROM boundary_edges
    GROUP BY ALL
),
centres AS (
    SELECT site_id, cell_y, cell_x, cell_y / 4000 AS lat, cell_x / 4000 AS lon
    FROM boxes, unnest(ys) y(cell_y), unnest(xs) x(cell_x)
),
inside AS (
    SELECT site_id, cell_y, cell_x
    FROM centres JOIN boundary_edges USING (site_id)
    WHERE lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL
    HAVING count(*) FILTER ((y1 > lat) <> (y2 > lat)
                            AND lon < x1 + (lat - y1) * (x2 - x1) / nullif(y2 - y1, 0)) % 2 = 1
        OR bool_or(lon BETWEEN least(x1, x2) AND greatest(x1, x2)
                   AND (x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1))
),
flown AS (
    SELECT site_id, cell_y, cell_x, count(DISTINCT capture_id) AS visits
    FROM site_samples GROUP BY ALL
)
SELECT site_id, count(cell_y) AS cells, count(visits) AS surveyed,
       count(*) FILTER (visits >= 2) AS resurveyed, surveyed / nullif(cells, 0) AS share
FROM boxes LEFT JOIN inside USING (site_id) LEFT JOIN flown USING (site_id, cell_y, cell_x)
GROUP BY site_id
