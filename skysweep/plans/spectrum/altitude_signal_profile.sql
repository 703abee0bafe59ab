WITH layers AS (
    SELECT site_id, band, 10 * floor(alt / 10)::BIGINT AS layer_m, count(*) AS n,
           count(DISTINCT sourcemac) AS transmitters, avg(signal) AS mean_dbm,
           list(signal ORDER BY signal) AS sorted
    FROM site_samples
    WHERE band IS NOT NULL AND abs(alt) <= 10000
    GROUP BY ALL
)
SELECT site_id, band, layer_m, n AS samples, transmitters, mean_dbm,
       sorted[(n + 9) // 10] AS p10, sorted[(n + 1) // 2] AS p50, sorted[(9 * n + 9) // 10] AS p90
FROM layers
