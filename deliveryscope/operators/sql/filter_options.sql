-- Choices of the cascading selectors per phase.
WITH snap AS (
  SELECT CASE WHEN epic_key IN ('N/A', '') THEN NULL ELSE epic_key END AS epic_key, CASE WHEN story_key IN ('N/A', '') THEN NULL ELSE story_key END AS story_key, CASE WHEN story_title IN ('N/A', '') THEN NULL ELSE story_title END AS story_title, CASE WHEN lake IN ('N/A', '') THEN NULL ELSE lake END AS lake,
         issue_key, title, status, created_raw, updated_raw, subtask_count, category, phase
  FROM subtask_snapshot
),
o AS (
  SELECT DISTINCT phase, 'lake' AS facet, CAST(NULL AS VARCHAR) AS lake_choice, lake AS value FROM snap WHERE lake IS NOT NULL
  UNION SELECT DISTINCT phase, 'story_title', NULL, story_title FROM snap WHERE story_title IS NOT NULL
  UNION SELECT DISTINCT phase, 'story_title', lake, story_title FROM snap WHERE story_title IS NOT NULL AND lake IS NOT NULL
  UNION SELECT DISTINCT phase, 'category', NULL, category FROM snap WHERE category IS NOT NULL
  UNION SELECT DISTINCT phase, 'category', lake, category FROM snap WHERE category IS NOT NULL AND lake IS NOT NULL
)
SELECT phase, facet, lake_choice, value,
       CAST(row_number() OVER (PARTITION BY phase, facet, lake_choice ORDER BY value COLLATE "binary") AS INTEGER) AS rank
FROM o
