WITH contained AS (
    SELECT capture_id, seq, site_id
    FROM usable_fixes JOIN boundary_edges ON lat BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL
    HAVING count(*) FILTER ((y1 > lat) <> (y2 > lat)
                            AND lon < x1 + (lat - y1) * (x2 - x1) / nullif(y2 - y1, 0)) % 2 = 1
        OR bool_or(lon BETWEEN least(x1, x2) AND greatest(x1, x2)
                   AND (x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1))
),
matches AS (
    SELECT capture_id, site_id, count(*) AS inside
    FROM contained
    GROUP BY capture_id, site_id
    QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY count(*) DESC, site_id) = 1
)
SELECT capture_id, n AS fixes, m.site_id AS matched_site_id, coalesce(inside, 0) AS inside,
       c.site_id AS logged_site_id
FROM (SELECT capture_id, count(*) AS n FROM usable_fixes GROUP BY ALL)
LEFT JOIN matches m USING (capture_id)
LEFT JOIN captures c USING (capture_id)
