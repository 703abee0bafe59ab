WITH directed AS (
    SELECT *, radians(lat) AS a, radians(entry_lat) AS b, radians(entry_lon - lon) AS turn,
           degrees(atan2(sin(turn) * cos(b), cos(a) * sin(b) - sin(a) * cos(b) * cos(turn)))
               - heading + 720 AS direction
    FROM ranged_samples
    WHERE rig_id IS NOT NULL AND heading BETWEEN 0 AND 360 AND ground_m BETWEEN 20 AND 1000
)
SELECT rig_id, floor((direction + 15) / 30)::INTEGER % 12 AS sector, count(*) AS samples,
       count(DISTINCT sourcemac) AS access_points, avg(signal + 20 * log10(ground_m)) AS level_db
FROM directed
GROUP BY ALL
