-- Wall-clock creation time of each distinct creation text.
SELECT created_raw, CASE WHEN regexp_matches(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN try_cast(regexp_extract(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})T', 1) || ' ' || regexp_extract(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), 'T(\d{2}:\d{2}:\d{2}(\.\d+)?)', 1) AS TIMESTAMP) WHEN regexp_matches(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS TIMESTAMP) WHEN regexp_matches(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y') END AS created_at
FROM (SELECT DISTINCT created_raw FROM subtask_snapshot WHERE created_raw IS NOT NULL) t
