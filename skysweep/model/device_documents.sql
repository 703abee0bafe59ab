-- Device rows with their document as text, and its defect unless it is one JSON object.
SELECT *,
       CASE WHEN device IS NULL THEN 'missing'
            WHEN text IS NULL THEN 'bad_utf8'
            WHEN NOT json_valid(text) THEN 'bad_json'
            WHEN json_type(text) <> 'OBJECT' THEN 'not_object' END AS defect
FROM (SELECT *, try(decode(device)) AS text FROM devices)
