-- Valid packets with their sender's name and their series label.
SELECT p.*, coalesce(n.ssid, 'NaN') AS ssid,
       printf('%s [%s]  @ CH%s (%sMHz)', coalesce(n.ssid, 'NaN'), sourcemac,
              coalesce(channel::VARCHAR, 'NaN'),
              coalesce((frequency / 1000)::VARCHAR, 'nan')) AS label
FROM valid_packets p
LEFT JOIN names n ON n.capture_id = p.capture_id AND n.devmac = p.sourcemac
