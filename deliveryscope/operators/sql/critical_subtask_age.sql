-- Age in whole days of open critical subtasks at 2026-03-20 12:00.
WITH snap AS (
  SELECT CASE WHEN epic_key IN ('N/A', '') THEN NULL ELSE epic_key END AS epic_key, CASE WHEN story_key IN ('N/A', '') THEN NULL ELSE story_key END AS story_key, CASE WHEN story_title IN ('N/A', '') THEN NULL ELSE story_title END AS story_title, CASE WHEN lake IN ('N/A', '') THEN NULL ELSE lake END AS lake,
         issue_key, title, status, created_raw, updated_raw, subtask_count, category, phase
  FROM subtask_snapshot
),
a AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN try_cast(regexp_extract(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})T', 1) || ' ' || regexp_extract(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), 'T(\d{2}:\d{2}:\d{2}(\.\d+)?)', 1) AS TIMESTAMP) WHEN regexp_matches(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS TIMESTAMP) WHEN regexp_matches(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y') END AS created_at FROM snap
  WHERE NOT coalesce(status IN ('Done', 'Closed', 'Resolved', 'Concluído', 'Concluida', 'Canceled', 'Cancelled', 'Cancelado'), false) AND category IN ('Story Bug', 'RN', 'RN-FMK')
)
SELECT phase, issue_key, story_title, lake, title, status, category, created_at,
       CAST(floor(epoch_us(TIMESTAMP '2026-03-20 12:00:00' - created_at) / 86400000000.0) AS BIGINT) AS days_open
FROM a WHERE created_at IS NOT NULL
