SELECT capture_id, count(label) AS valid_packets,
       (SELECT count(DISTINCT devmac)
        FROM devices d WHERE d.capture_id = known.capture_id) AS device_macs,
       nullif(count(DISTINCT ts_sec), 0) AS report_rows,
       6 + nullif(count(DISTINCT label), 0) AS report_columns
FROM (SELECT capture_id FROM packets UNION SELECT capture_id FROM devices) known
LEFT JOIN labelled USING (capture_id)
GROUP BY capture_id
