SELECT capture_id, msg_type, count(*) AS messages, sum(deliveries - 1)::BIGINT AS redelivered,
       median(step)::DOUBLE AS median_ms, max(step) AS max_ms,
       count(*) FILTER (step < 0) AS backwards
FROM (
    SELECT capture_id, msg_type, count(*) AS deliveries,
           recv_ms - lag(recv_ms) OVER (PARTITION BY capture_id, msg_type ORDER BY seq) AS step
    FROM telemetry
    GROUP BY capture_id, msg_type, seq, recv_ms
)
GROUP BY ALL
