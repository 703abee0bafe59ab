SELECT site_id, sourcemac, sum(w * lat) / sum(w) AS lat, sum(w * lon) / sum(w) AS lon,
       count(*) AS samples, count(DISTINCT capture_id) AS captures, max(signal) AS peak
FROM (SELECT *, 10 ^ (signal / 10) AS w FROM site_samples)
WHERE sourcemac <> '00:00:00:00:00:00'
GROUP BY site_id, sourcemac
HAVING count(*) >= 5
