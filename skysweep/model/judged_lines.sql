-- Logged sentences with their body and the verdict on their frame and checksum.
SELECT capture_id, seq, line[2:-4] AS body,
       CASE WHEN coalesce(line, '') = '' THEN 'empty'
            WHEN NOT regexp_full_match(line, '\$[ -#%-)+-~]+\*[0-9A-Fa-f]{2}') THEN 'unframed'
            WHEN printf('%02X', list_bit_xor([ascii(c) FOR c IN split(line[2:-4], '')]))
                 = upper(line[-2:]) THEN 'ok'
            ELSE 'bad_checksum' END AS verdict
FROM nmea_lines
