-- Typed plan lines.
SELECT phase, plan_id, replace(replace(replace(trim(regexp_replace(replace(replace(upper(regexp_replace(plan_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '[', ''), ']', ''), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')), ' - ', '-'), ' -', '-'), '- ', '-') AS story_id, title, lake, CASE WHEN regexp_matches(regexp_replace(due_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(regexp_replace(due_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y') AS DATE) WHEN regexp_matches(regexp_replace(due_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(regexp_replace(due_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS due_date, CAST(CASE nullif(regexp_extract(title, 'TAMANHO:[\s\x{0B}\x{85}\p{Z}]*([PGM])', 1), '') WHEN 'P' THEN 3 WHEN 'M' THEN 5 WHEN 'G' THEN 8 ELSE 0 END AS BIGINT) AS points
FROM delivery_plan
