WITH observations AS (
    SELECT *, row_number() OVER (PARTITION BY devmac ORDER BY started_at, capture_id) AS n,
           n - row_number() OVER (PARTITION BY devmac, ssid ORDER BY started_at, capture_id) AS run
    FROM names JOIN captures USING (capture_id)
    WHERE ssid <> 'NaN'
)
SELECT devmac, (row_number() OVER runs)::INTEGER AS version, ssid, min(started_at) AS valid_from,
       lead(min(started_at)) OVER runs AS valid_to, count(*) AS captures
FROM observations
GROUP BY devmac, ssid, run
WINDOW runs AS (PARTITION BY devmac ORDER BY min(n))
