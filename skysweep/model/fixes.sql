-- Distinct, complete position messages after the first heartbeat, in physical units.
SELECT DISTINCT capture_id, seq, recv_ms, relative_alt,
       lat / 1e7 AS lat, lon / 1e7 AS lon, relative_alt / 1000 AS alt,
       CASE WHEN hdg = 65535 THEN 0 ELSE hdg / 100 END AS heading,
       sqrt(vx::DOUBLE * vx + vy::DOUBLE * vy) / 100 AS speed
FROM telemetry t
WHERE msg_type = 'GLOBAL_POSITION_INT'
  AND t.lat IS NOT NULL AND t.lon IS NOT NULL AND relative_alt IS NOT NULL
  AND hdg IS NOT NULL AND vx IS NOT NULL AND vy IS NOT NULL
  AND seq > (SELECT min(h.seq) FROM telemetry h
             WHERE h.capture_id = t.capture_id AND h.msg_type = 'HEARTBEAT')
