WITH seconds AS (
    SELECT capture_id, ts_sec, sourcemac, frequency, band, channel, max(signal) AS peak
    FROM valid_packets
    WHERE signal < 0 AND band IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT strftime(epoch_ms(ts_sec * 1000), '%Y-%m') AS month, band, channel, count(*) AS n,
           list(peak ORDER BY peak) AS sorted
    FROM seconds
    GROUP BY ALL
)
SELECT month, band, channel, n AS peaks, sorted[(n + 19) // 20] AS p05,
       sorted[(n + 1) // 2] AS p50, sorted[(19 * n + 19) // 20] AS p95
FROM months
