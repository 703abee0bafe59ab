-- The edges of each proper boundary, with the one that closes the ring.
SELECT site_id, boundary[i].lat AS y1, boundary[i].lon AS x1,
       boundary[i % len(boundary) + 1].lat AS y2, boundary[i % len(boundary) + 1].lon AS x2
FROM (
    SELECT *, unnest(generate_series(1, len(boundary))) AS i
    FROM sites
    WHERE len(boundary) >= 3
      AND len([v FOR v IN boundary IF isfinite(v.lat) AND isfinite(v.lon)]) = len(boundary)
)
