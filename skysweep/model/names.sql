-- Each device's name in each capture, from its last record.
SELECT capture_id, devmac, arg_max(coalesce(ssid, 'NaN'), seq) AS ssid
FROM device_records
GROUP BY ALL
