SELECT json_key, kind, count(*) AS documents, count(DISTINCT capture_id) AS captures,
       max(bytes) AS max_bytes
FROM (
    SELECT capture_id, json_key, kind, bytes FROM device_members
    UNION ALL
    SELECT capture_id, NULL, defect, octet_length(device)
    FROM device_documents WHERE defect IS NOT NULL
)
GROUP BY ALL
