-- Size letter and points of each distinct story title.
WITH snap AS (
  SELECT CASE WHEN epic_key IN ('N/A', '') THEN NULL ELSE epic_key END AS epic_key, CASE WHEN story_key IN ('N/A', '') THEN NULL ELSE story_key END AS story_key, CASE WHEN story_title IN ('N/A', '') THEN NULL ELSE story_title END AS story_title, CASE WHEN lake IN ('N/A', '') THEN NULL ELSE lake END AS lake,
         issue_key, title, status, created_raw, updated_raw, subtask_count, category, phase
  FROM subtask_snapshot
)
SELECT story_title, nullif(regexp_extract(story_title, 'TAMANHO:[\s\x{0B}\x{85}\p{Z}]*([PGM])', 1), '') AS size, CAST(CASE nullif(regexp_extract(story_title, 'TAMANHO:[\s\x{0B}\x{85}\p{Z}]*([PGM])', 1), '') WHEN 'P' THEN 3 WHEN 'M' THEN 5 WHEN 'G' THEN 8 ELSE 0 END AS BIGINT) AS points
FROM (SELECT DISTINCT story_title FROM snap WHERE story_title IS NOT NULL) t
