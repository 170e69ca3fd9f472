-- Every subtask of a phase numbered by issue key, descending.
WITH snap AS (
  SELECT CASE WHEN epic_key IN ('N/A', '') THEN NULL ELSE epic_key END AS epic_key, CASE WHEN story_key IN ('N/A', '') THEN NULL ELSE story_key END AS story_key, CASE WHEN story_title IN ('N/A', '') THEN NULL ELSE story_title END AS story_title, CASE WHEN lake IN ('N/A', '') THEN NULL ELSE lake END AS lake,
         issue_key, title, status, created_raw, updated_raw, subtask_count, category, phase
  FROM subtask_snapshot
)
SELECT phase,
       row_number() OVER (PARTITION BY phase ORDER BY issue_key DESC, lake ASC NULLS FIRST, story_key ASC NULLS FIRST,
                          story_title ASC NULLS FIRST, title ASC NULLS FIRST, status ASC NULLS FIRST, category ASC NULLS FIRST) AS row_no,
       lake, story_key, story_title, issue_key, title, status, category
FROM snap
