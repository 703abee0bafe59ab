WITH magnitudes AS (
    SELECT *, round(abs(lat) * 1e7)::BIGINT AS y, round(abs(lon) * 1e7)::BIGINT AS x
    FROM smoothed_fixes SEMI JOIN usable_fixes USING (capture_id, seq)
),
fields AS (
    SELECT *, strftime(epoch_ms(recv_ms), '%H%M%S') AS clock,
           printf('%02d%09.6f,%s,%03d%09.6f,%s',
                  y // 10000000, y % 10000000 * 6 / 1e6, if(lat < 0, 'S', 'N'),
                  x // 10000000, x % 10000000 * 6 / 1e6, if(lon < 0, 'W', 'E')) AS place
    FROM magnitudes
),
bodies AS (
    SELECT capture_id, seq, 0 AS pos,
           printf('GPGGA,%s,%s,1,08,0.9,%.1f,M,0.0,M,,', clock, place, alt) AS body
    FROM fields
    UNION ALL
    SELECT capture_id, seq, 1,
           printf('GPRMC,%s,A,%s,%.1f,%.1f,%s,,,A', clock, place, speed_ema * 1.94384::DOUBLE,
                  heading, strftime(epoch_ms(recv_ms), '%d%m%y'))
    FROM fields
)
SELECT capture_id, seq, pos,
       printf('$%s*%02X', body, list_bit_xor([ascii(c) FOR c IN split(body, '')])) AS sentence
FROM bodies
