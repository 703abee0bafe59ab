-- Each site's newest entry for each address.
SELECT site_id, upper(mac) AS sourcemac, asset_id, ssid, lat, lon,
       if(isnan(frequency), NULL, frequency) AS frequency,
       if(isnan(height_m), NULL, height_m) AS height_m,
       abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0) AS placed
FROM access_points
WHERE mac IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, upper(mac) ORDER BY asset_id DESC) = 1
