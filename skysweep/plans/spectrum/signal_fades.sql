SELECT *, (median(peak) OVER recent)::DOUBLE AS baseline, (count(*) OVER recent)::INTEGER AS history
FROM (
    SELECT capture_id, sourcemac, frequency, ts_sec, max(signal) AS peak
    FROM valid_packets WHERE signal < 0 GROUP BY ALL
)
WINDOW recent AS (PARTITION BY capture_id, sourcemac, frequency ORDER BY ts_sec
                  RANGE BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY history >= 3 AND peak <= baseline - 10
