WITH peaks AS (
    SELECT capture_id, sourcemac, max(signal) AS peak
    FROM valid_packets WHERE signal < 0 GROUP BY ALL
),
pairs AS (
    SELECT capture_id, site_id,
           lag(capture_id) OVER (PARTITION BY site_id ORDER BY started_at, capture_id) AS before_id
    FROM captures SEMI JOIN peaks USING (capture_id)
    WHERE site_id IS NOT NULL
    QUALIFY before_id IS NOT NULL
),
compared AS (
    SELECT c.capture_id, sourcemac, site_id, before_id,
           max(peak) FILTER (p.capture_id = before_id) AS past,
           max(peak) FILTER (p.capture_id = c.capture_id) AS present
    FROM pairs c JOIN peaks p ON p.capture_id IN (c.capture_id, before_id)
    GROUP BY ALL
)
SELECT capture_id, sourcemac, site_id, before_id AS previous_capture_id,
       CASE WHEN past IS NULL THEN 'new' WHEN present IS NULL THEN 'gone'
            WHEN present - past >= 10 THEN 'stronger'
            WHEN past - present >= 10 THEN 'weaker' END AS change,
       past AS previous_peak, present AS peak
FROM compared
WHERE change IS NOT NULL
