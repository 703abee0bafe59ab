-- The top-level members of each readable document. Of a repeated key the last counts.
SELECT d.capture_id, d.seq, octet_length(d.device) AS bytes, m.key AS json_key,
       CASE WHEN m.type = 'VARCHAR' THEN 'string'
            WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(m.type) END AS kind,
       CASE WHEN m.type = 'VARCHAR' THEN nullif(m.value ->> '$', '') END AS text
FROM device_documents d, json_each(CASE WHEN d.defect IS NULL THEN d.text ELSE '{}' END) m
QUALIFY row_number() OVER (PARTITION BY d.capture_id, d.seq, m.key ORDER BY m.id DESC) = 1
