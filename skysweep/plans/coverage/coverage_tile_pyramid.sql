SELECT zoom::INTEGER AS zoom,
       least(floor(2 ^ zoom * (lon + 180) / 360), 2 ^ zoom - 1)::BIGINT AS tile_x,
       floor(2 ^ zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::BIGINT AS tile_y,
       count(*) AS samples, count(DISTINCT sourcemac) AS transmitters, max(signal) AS peak,
       first(sourcemac ORDER BY signal DESC, sourcemac) AS peak_mac
FROM (SELECT *, unnest(range(21)) AS zoom FROM samples WHERE abs(lat) <= 85)
GROUP BY ALL
