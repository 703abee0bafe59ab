WITH last_heard AS (
    SELECT site_id, sourcemac, ts_sec, capture_id
    FROM valid_packets JOIN captures USING (capture_id)
    QUALIFY row_number() OVER (PARTITION BY site_id, sourcemac
                               ORDER BY ts_sec DESC, capture_id DESC) = 1
),
commonest AS (
    SELECT capture_id, sourcemac, frequency AS heard_frequency
    FROM valid_packets
    WHERE frequency IS NOT NULL
    GROUP BY capture_id, sourcemac, frequency
    QUALIFY row_number() OVER (PARTITION BY capture_id, sourcemac
                               ORDER BY count(*) DESC, frequency) = 1
),
heard_names AS (SELECT capture_id, devmac AS sourcemac, nullif(ssid, 'NaN') AS heard_ssid
                FROM names)
SELECT site_id, sourcemac AS mac, asset_id, ts_sec AS last_ts, capture_id, heard_ssid,
       heard_frequency, heard_ssid = ssid AS name_ok, heard_frequency = frequency AS frequency_ok
FROM register
LEFT JOIN last_heard USING (site_id, sourcemac)
LEFT JOIN commonest USING (capture_id, sourcemac)
LEFT JOIN heard_names USING (capture_id, sourcemac)
