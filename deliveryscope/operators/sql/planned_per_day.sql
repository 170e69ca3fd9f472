-- Planned story finishes per phase, lake view and due day.
WITH snap AS (
  SELECT CASE WHEN epic_key IN ('N/A', '') THEN NULL ELSE epic_key END AS epic_key, CASE WHEN story_key IN ('N/A', '') THEN NULL ELSE story_key END AS story_key, CASE WHEN story_title IN ('N/A', '') THEN NULL ELSE story_title END AS story_title, CASE WHEN lake IN ('N/A', '') THEN NULL ELSE lake END AS lake,
         issue_key, title, status, created_raw, updated_raw, subtask_count, category, phase
  FROM subtask_snapshot
),
p AS (
  SELECT phase, lake, replace(replace(replace(trim(regexp_replace(replace(replace(upper(regexp_replace(plan_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '[', ''), ']', ''), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')), ' - ', '-'), ' -', '-'), '- ', '-') AS story_id, CASE WHEN regexp_matches(regexp_replace(due_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(regexp_replace(due_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y') AS DATE) WHEN regexp_matches(regexp_replace(due_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(regexp_replace(due_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS due_date,
         CAST(CASE nullif(regexp_extract(title, 'TAMANHO:[\s\x{0B}\x{85}\p{Z}]*([PGM])', 1), '') WHEN 'P' THEN 3 WHEN 'M' THEN 5 WHEN 'G' THEN 8 ELSE 0 END AS BIGINT) AS points
  FROM delivery_plan
),
lakes AS (SELECT DISTINCT phase, lake FROM snap WHERE lake IS NOT NULL),
pv AS (
  SELECT phase, CAST(NULL AS VARCHAR) AS lake, story_id, due_date, points FROM p
  UNION ALL SELECT p.phase, p.lake, p.story_id, p.due_date, p.points FROM p JOIN lakes ON p.phase = lakes.phase AND p.lake = lakes.lake
),
planned AS (
  SELECT phase, lake, due_date AS day, count(*) AS planned FROM pv WHERE due_date IS NOT NULL GROUP BY phase, lake, due_date
)
SELECT phase, lake, day, planned FROM planned
