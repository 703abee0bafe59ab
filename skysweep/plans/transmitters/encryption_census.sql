WITH newest AS (
    SELECT site_id, upper(devmac) AS sourcemac, coalesce(crypt, 'unknown') AS crypt
    FROM device_records JOIN captures USING (capture_id)
    WHERE site_id IS NOT NULL AND device_type = 'Wi-Fi AP'
    QUALIFY row_number() OVER (PARTITION BY site_id, upper(devmac)
                               ORDER BY started_at DESC, capture_id DESC, seq DESC) = 1
)
SELECT site_id, asset_id IS NOT NULL AS registered, crypt, count(*) AS access_points,
       count(*) / sum(count(*)) OVER (PARTITION BY site_id, registered) AS share
FROM newest LEFT JOIN register USING (site_id, sourcemac)
GROUP BY site_id, registered, crypt
