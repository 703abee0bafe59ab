WITH sited AS (
    SELECT f.*, site_id, ceiling_m, row_number() OVER (PARTITION BY capture_id ORDER BY seq) AS n
    FROM usable_fixes f JOIN captures USING (capture_id) JOIN sites USING (site_id)
),
broken AS (
    SELECT capture_id, site_id, seq, n, recv_ms, alt, 'ceiling' AS rule
    FROM sited WHERE alt > ceiling_m
    UNION ALL
    SELECT capture_id, site_id, seq, n, recv_ms, alt, 'boundary'
    FROM sited JOIN boundary_edges USING (site_id)
    GROUP BY ALL
    HAVING count(*) FILTER ((y1 > lat) <> (y2 > lat)
                            AND lon < x1 + (lat - y1) * (x2 - x1) / nullif(y2 - y1, 0)) % 2 = 0
       AND NOT bool_or(lat BETWEEN least(y1, y2) AND greatest(y1, y2)
                       AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)
                       AND (x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1))
)
SELECT capture_id, rule, min(seq) AS first_seq, max(seq) AS last_seq, site_id,
       arg_min(recv_ms, seq) AS start_ms, arg_max(recv_ms, seq) AS end_ms,
       count(*) AS fixes, max(alt) AS max_alt
FROM (SELECT *, n - row_number() OVER (PARTITION BY capture_id, rule ORDER BY n) AS run FROM broken)
GROUP BY capture_id, site_id, rule, run
