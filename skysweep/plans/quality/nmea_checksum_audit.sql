SELECT capture_id, verdict,
       CASE WHEN verdict = 'ok' THEN split_part(body, ',', 1) END AS sentence_type,
       count(*) AS lines, min(seq) AS first_seq
FROM judged_lines
GROUP BY ALL
