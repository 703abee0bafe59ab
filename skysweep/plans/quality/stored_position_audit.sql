SELECT capture_id, reading, count(*) AS packets,
       count(*) / sum(count(*)) OVER (PARTITION BY capture_id) AS share
FROM position_readings
WHERE witness = 'telemetry'
GROUP BY capture_id, reading
