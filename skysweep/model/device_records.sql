-- Device rows that have an address, with the name, type and encryption in their document.
SELECT capture_id, seq, devmac,
       max(text) FILTER (json_key = 'kismet.device.base.name') AS ssid,
       max(text) FILTER (json_key = 'kismet.device.base.type') AS device_type,
       max(text) FILTER (json_key = 'kismet.device.base.crypt') AS crypt
FROM devices LEFT JOIN device_members USING (capture_id, seq)
WHERE devmac IS NOT NULL
GROUP BY ALL
