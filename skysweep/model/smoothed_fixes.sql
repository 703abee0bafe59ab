-- Fixes with the moving average of their speed, folded from the start of the capture.
SELECT *,
       list_reduce(list(speed) OVER (PARTITION BY capture_id ORDER BY seq),
                   lambda e, x: 0.25::DOUBLE * x + 0.75::DOUBLE * e, 0::DOUBLE) AS speed_ema
FROM fixes
