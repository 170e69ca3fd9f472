-- Written lakes that differ from the story tag's lake.
WITH snap AS (
  SELECT CASE WHEN epic_key IN ('N/A', '') THEN NULL ELSE epic_key END AS epic_key, CASE WHEN story_key IN ('N/A', '') THEN NULL ELSE story_key END AS story_key, CASE WHEN story_title IN ('N/A', '') THEN NULL ELSE story_title END AS story_title, CASE WHEN lake IN ('N/A', '') THEN NULL ELSE lake END AS lake,
         issue_key, title, status, created_raw, updated_raw, subtask_count, category, phase
  FROM subtask_snapshot
)
SELECT phase, lake AS written, nullif(CASE WHEN contains(regexp_replace(nullif(regexp_extract(story_title, '\[([^\n]+?)\]', 1), ''), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '-') THEN regexp_replace(split_part(regexp_replace(nullif(regexp_extract(story_title, '\[([^\n]+?)\]', 1), ''), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '-', 1), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') ELSE regexp_replace(nullif(regexp_extract(story_title, '\[([^\n]+?)\]', 1), ''), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') END, '') AS derived, count(*) AS n
FROM snap WHERE lake IS DISTINCT FROM nullif(CASE WHEN contains(regexp_replace(nullif(regexp_extract(story_title, '\[([^\n]+?)\]', 1), ''), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '-') THEN regexp_replace(split_part(regexp_replace(nullif(regexp_extract(story_title, '\[([^\n]+?)\]', 1), ''), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '-', 1), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') ELSE regexp_replace(nullif(regexp_extract(story_title, '\[([^\n]+?)\]', 1), ''), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') END, '')
GROUP BY phase, lake, nullif(CASE WHEN contains(regexp_replace(nullif(regexp_extract(story_title, '\[([^\n]+?)\]', 1), ''), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '-') THEN regexp_replace(split_part(regexp_replace(nullif(regexp_extract(story_title, '\[([^\n]+?)\]', 1), ''), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '-', 1), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') ELSE regexp_replace(nullif(regexp_extract(story_title, '\[([^\n]+?)\]', 1), ''), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') END, '')
