WITH points AS (
    SELECT site_id, band, signal, d, -10 * log10(d) AS x
    FROM (SELECT *, sqrt(ground_m ^ 2 + (alt - height_m) ^ 2) AS d FROM ranged_samples)
    WHERE band IS NOT NULL AND d BETWEEN 1 AND 1000
),
fits AS (
    SELECT site_id, band, count(*) AS n, regr_intercept(signal, x) AS power_1m,
           regr_slope(signal, x) AS exponent
    FROM points
    GROUP BY ALL
    HAVING n >= 30 AND max(d) - min(d) >= 10
)
SELECT site_id, band, n AS samples, power_1m, exponent,
       sqrt(avg((signal - power_1m - exponent * x) ^ 2)) AS rmse
FROM fits JOIN points USING (site_id, band)
GROUP BY ALL
