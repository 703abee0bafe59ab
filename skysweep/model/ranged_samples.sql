-- Samples of radios with a registered place, and their ground distance from it.
SELECT s.*, r.lat AS entry_lat, r.lon AS entry_lon, height_m,
       12742000 * asin(sqrt(sin(radians(r.lat - s.lat) / 2) ^ 2 + cos(radians(s.lat))
           * cos(radians(r.lat)) * sin(radians(r.lon - s.lon) / 2) ^ 2)) AS ground_m
FROM site_samples s JOIN register r USING (site_id, sourcemac)
WHERE placed
