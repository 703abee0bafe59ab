SELECT DISTINCT capture_id, seq, recv_ms, msg_type, lat, lon, relative_alt, hdg, vx, vy,
       CASE WHEN lat IS NULL THEN 'lat' WHEN lon IS NULL THEN 'lon'
            WHEN relative_alt IS NULL THEN 'relative_alt' WHEN hdg IS NULL THEN 'hdg'
            WHEN vx IS NULL THEN 'vx' WHEN vy IS NULL THEN 'vy' END AS bad_field
FROM telemetry t
WHERE msg_type = 'GLOBAL_POSITION_INT' AND bad_field IS NOT NULL
  AND EXISTS (FROM telemetry h
              WHERE h.capture_id = t.capture_id AND h.msg_type = 'HEARTBEAT' AND h.seq < t.seq)
