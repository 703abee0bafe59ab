-- Each capture with the highest-ranking other one that holds nine tenths of its frames.
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY capture_id) AS frames
    FROM (SELECT DISTINCT capture_id, ts_sec, sourcemac, frequency, signal FROM valid_packets)
),
originals AS (
    SELECT a.capture_id, b.capture_id AS duplicate_of, count(*) AS shared
    FROM held a
    JOIN held b ON a.ts_sec = b.ts_sec AND a.sourcemac = b.sourcemac
               AND a.frequency IS NOT DISTINCT FROM b.frequency
               AND a.signal IS NOT DISTINCT FROM b.signal
    WHERE (-b.frames, b.capture_id) < (-a.frames, a.capture_id)
    GROUP BY a.capture_id, a.frames, b.capture_id, b.frames
    HAVING 10 * count(*) >= 9 * a.frames
    QUALIFY row_number() OVER (PARTITION BY a.capture_id ORDER BY b.frames DESC, b.capture_id) = 1
)
SELECT * FROM (SELECT DISTINCT capture_id, frames FROM held) LEFT JOIN originals USING (capture_id)
