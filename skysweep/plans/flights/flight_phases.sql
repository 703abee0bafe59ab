WITH phased AS (
    SELECT *, CASE WHEN relative_alt < 2000 THEN 'ground'
                   WHEN speed_ema < 1 THEN 'hover' ELSE 'cruise' END AS phase
    FROM smoothed_fixes
),
marked AS (
    SELECT *, phase <> lag(phase) OVER w OR recv_ms - lag(recv_ms) OVER w > 60000 AS starts
    FROM phased
    WINDOW w AS (PARTITION BY capture_id ORDER BY seq)
)
SELECT capture_id, min(seq) AS first_seq, max(seq) AS last_seq, phase,
       arg_min(recv_ms, seq) AS start_ms, arg_max(recv_ms, seq) AS end_ms,
       count(*) AS fixes, avg(speed) AS mean_speed
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY capture_id ORDER BY seq) AS run
      FROM marked)
GROUP BY capture_id, run, phase
