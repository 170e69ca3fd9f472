-- Planned and started stories matched per phase.
WITH snap AS (
  SELECT CASE WHEN epic_key IN ('N/A', '') THEN NULL ELSE epic_key END AS epic_key, CASE WHEN story_key IN ('N/A', '') THEN NULL ELSE story_key END AS story_key, CASE WHEN story_title IN ('N/A', '') THEN NULL ELSE story_title END AS story_title, CASE WHEN lake IN ('N/A', '') THEN NULL ELSE lake END AS lake,
         issue_key, title, status, created_raw, updated_raw, subtask_count, category, phase
  FROM subtask_snapshot
),
p AS (
  SELECT phase, story_id, count(*) AS plan_rows, count(due_date) AS dated_plan_rows FROM (
    SELECT phase, replace(replace(replace(trim(regexp_replace(replace(replace(upper(regexp_replace(plan_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '[', ''), ']', ''), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')), ' - ', '-'), ' -', '-'), '- ', '-') AS story_id, CASE WHEN regexp_matches(regexp_replace(due_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(regexp_replace(due_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y') AS DATE) WHEN regexp_matches(regexp_replace(due_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(regexp_replace(due_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS due_date FROM delivery_plan) x
  WHERE story_id IS NOT NULL GROUP BY phase, story_id
),
s AS (
  SELECT phase, story_id, count(*) AS subtasks FROM (SELECT phase, replace(replace(replace(trim(regexp_replace(replace(replace(upper(regexp_replace(nullif(regexp_extract(story_title, '\[([^\]]+)\]', 1), ''), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '[', ''), ']', ''), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')), ' - ', '-'), ' -', '-'), '- ', '-') AS story_id FROM snap) x
  WHERE story_id IS NOT NULL GROUP BY phase, story_id
)
SELECT coalesce(p.phase, s.phase) AS phase, coalesce(p.story_id, s.story_id) AS story_id,
       coalesce(p.plan_rows, 0) AS plan_rows, coalesce(p.dated_plan_rows, 0) AS dated_plan_rows,
       coalesce(s.subtasks, 0) AS subtasks,
       CASE WHEN p.plan_rows > 0 AND s.subtasks > 0 THEN 'both' WHEN p.plan_rows > 0 THEN 'plan_only' ELSE 'snapshot_only' END AS coverage
FROM p FULL OUTER JOIN s ON p.phase = s.phase AND p.story_id = s.story_id
