-- The fix in each sound RMC sentence, with the height of the matching GGA sentence before it.
WITH parsed AS (
    SELECT capture_id, seq, CASE WHEN verdict = 'ok' THEN split(body, ',') END AS f
    FROM judged_lines
),
paired AS (
    SELECT *, lag(f) OVER (PARTITION BY capture_id ORDER BY seq) AS g,
           try_strptime(f[10][1:4] || '20' || f[10][5:6] || f[2], '%d%m%Y%H%M%S') AS stamp
    FROM parsed
)
SELECT capture_id, seq, epoch(stamp)::BIGINT AS ts_sec,
       if(f[5] = 'S', -1, 1) * f[4]::DOUBLE AS lat,
       if(f[7] = 'W', -1, 1) * f[6]::DOUBLE AS lon,
       CASE WHEN len(g) = 15 AND g[1] = 'GPGGA' AND g[2] = f[2] AND g[3:6] = f[4:7]
                 AND regexp_full_match(g[10], '-?\d+(\.\d+)?') THEN g[10]::DOUBLE END AS alt,
       f[8]::DOUBLE AS knots, f[9]::DOUBLE AS heading
FROM paired
WHERE len(f) = 13 AND f[1] = 'GPRMC' AND f[3] = 'A' AND f[5] IN ('N', 'S') AND f[7] IN ('E', 'W')
  AND strftime(stamp, '%H%M%S') = f[2] AND strftime(stamp, '%d%m%y') = f[10]
  AND list_bool_and([regexp_full_match(x, '\d+(\.\d+)?') FOR x IN [f[4], f[6], f[8], f[9]]])
