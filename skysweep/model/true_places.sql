-- Each valid packet's position, decoded in the way that its capture's fixes bear out most often.
WITH verdicts AS (
    SELECT capture_id, reading AS found
    FROM position_readings
    WHERE reading NOT IN ('no_fix', 'mismatch')
    GROUP BY capture_id, reading
    QUALIFY row_number() OVER (PARTITION BY capture_id ORDER BY count(*) DESC, reading DESC) = 1
),
decoded AS (
    SELECT capture_id, seq, found, if(found = 'degrees', lat, lat * 60) AS y,
           CASE found WHEN 'degrees' THEN lon
                      WHEN 'hundreds' THEN 100 * trunc(lon) + 60 * (lon - trunc(lon))
                      ELSE lon * 60 END AS x,
           abs(y) <= 90 AND abs(x) <= 180 AND NOT (y = 0 AND x = 0) AS usable
    FROM valid_packets LEFT JOIN verdicts USING (capture_id)
)
SELECT capture_id, seq, coalesce(found, 'times_60') AS reading, found IS NOT NULL AS confirmed,
       if(usable, y, NULL) AS lat, if(usable, x, NULL) AS lon
FROM decoded
