-- Packets with null in place of NaN, and with their Wi-Fi band and channel.
SELECT *,
       floor((frequency - CASE band WHEN '2.4' THEN 2407000 WHEN '5' THEN 5000000
                                    WHEN '6' THEN 5950000 END) / 5000)::INTEGER AS channel
FROM (
    SELECT capture_id, seq, ts_sec, sourcemac, signal,
           if(isnan(frequency), NULL, frequency) AS frequency,
           if(isnan(lat), NULL, lat) AS lat,
           if(isnan(lon), NULL, lon) AS lon,
           if(isnan(alt), NULL, alt) AS alt,
           if(isnan(heading), NULL, heading) AS heading,
           CASE WHEN frequency BETWEEN 2412000 AND 2472000 THEN '2.4'
                WHEN frequency BETWEEN 5180000 AND 5825000 THEN '5'
                WHEN frequency BETWEEN 5955000 AND 7115000 THEN '6' END AS band
    FROM packets
)
