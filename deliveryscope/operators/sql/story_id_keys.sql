-- Tag and story id of each distinct story title.
WITH snap AS (
  SELECT CASE WHEN epic_key IN ('N/A', '') THEN NULL ELSE epic_key END AS epic_key, CASE WHEN story_key IN ('N/A', '') THEN NULL ELSE story_key END AS story_key, CASE WHEN story_title IN ('N/A', '') THEN NULL ELSE story_title END AS story_title, CASE WHEN lake IN ('N/A', '') THEN NULL ELSE lake END AS lake,
         issue_key, title, status, created_raw, updated_raw, subtask_count, category, phase
  FROM subtask_snapshot
)
SELECT story_title, nullif(regexp_extract(story_title, '\[([^\]]+)\]', 1), '') AS story_tag, replace(replace(replace(trim(regexp_replace(replace(replace(upper(regexp_replace(nullif(regexp_extract(story_title, '\[([^\]]+)\]', 1), ''), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '[', ''), ']', ''), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')), ' - ', '-'), ' -', '-'), '- ', '-') AS story_id
FROM (SELECT DISTINCT story_title FROM snap WHERE story_title IS NOT NULL) t
