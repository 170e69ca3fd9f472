-- Subtasks of phase ONDA_3 in lake VENDAS.
WITH snap AS (
  SELECT CASE WHEN epic_key IN ('N/A', '') THEN NULL ELSE epic_key END AS epic_key, CASE WHEN story_key IN ('N/A', '') THEN NULL ELSE story_key END AS story_key, CASE WHEN story_title IN ('N/A', '') THEN NULL ELSE story_title END AS story_title, CASE WHEN lake IN ('N/A', '') THEN NULL ELSE lake END AS lake,
         issue_key, title, status, created_raw, updated_raw, subtask_count, category, phase
  FROM subtask_snapshot
)
SELECT epic_key, story_key, story_title, lake, issue_key, title, status, created_raw, updated_raw, subtask_count, category, phase
FROM snap WHERE phase = 'ONDA_3' AND lake = 'VENDAS'
