-- Story bugs and business-rule subtasks per phase and lake view.
WITH snap AS (
  SELECT CASE WHEN epic_key IN ('N/A', '') THEN NULL ELSE epic_key END AS epic_key, CASE WHEN story_key IN ('N/A', '') THEN NULL ELSE story_key END AS story_key, CASE WHEN story_title IN ('N/A', '') THEN NULL ELSE story_title END AS story_title, CASE WHEN lake IN ('N/A', '') THEN NULL ELSE lake END AS lake,
         issue_key, title, status, created_raw, updated_raw, subtask_count, category, phase
  FROM subtask_snapshot
),
v AS (
  SELECT phase, CAST(NULL AS VARCHAR) AS lake, category FROM snap
  UNION ALL SELECT phase, lake, category FROM snap WHERE lake IS NOT NULL
)
SELECT phase, lake,
       count(*) FILTER (WHERE category = 'Story Bug') AS story_bugs,
       count(*) FILTER (WHERE contains(category, 'RN')) AS business_rules
FROM v GROUP BY phase, lake
