-- Fixes whose position is on the globe and is not (0, 0).
SELECT * FROM fixes WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
