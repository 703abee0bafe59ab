-- Valid packets with a measured signal and a usable position, in degrees and with their cell.
SELECT *,
       TRY_CAST(floor(4000 * lat + 0.5) AS BIGINT) AS cell_y,
       TRY_CAST(floor(4000 * lon + 0.5) AS BIGINT) AS cell_x
FROM (SELECT * REPLACE (lat * 60 AS lat, lon * 60 AS lon) FROM valid_packets)
WHERE signal < 0 AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
