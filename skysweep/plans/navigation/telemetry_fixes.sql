SELECT capture_id, seq, recv_ms, lat, lon, alt, heading, speed, speed_ema,
       speed_ema * 1.94384::DOUBLE AS knots
FROM smoothed_fixes
