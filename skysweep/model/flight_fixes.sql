-- Usable fixes with the number of their flight. A pause of over a minute starts a new one.
SELECT *, (count(*) FILTER (pause IS NULL OR pause > 60000)
           OVER (PARTITION BY capture_id ORDER BY seq))::INTEGER AS flight_no
FROM (
    SELECT *, recv_ms - lag(recv_ms) OVER (PARTITION BY capture_id ORDER BY seq) AS pause
    FROM usable_fixes
)
