-- Story points in scope per phase and lake view.
WITH snap AS (
  SELECT CASE WHEN epic_key IN ('N/A', '') THEN NULL ELSE epic_key END AS epic_key, CASE WHEN story_key IN ('N/A', '') THEN NULL ELSE story_key END AS story_key, CASE WHEN story_title IN ('N/A', '') THEN NULL ELSE story_title END AS story_title, CASE WHEN lake IN ('N/A', '') THEN NULL ELSE lake END AS lake,
         issue_key, title, status, created_raw, updated_raw, subtask_count, category, phase
  FROM subtask_snapshot
),
lakes AS (SELECT DISTINCT phase, lake FROM snap WHERE lake IS NOT NULL),
views AS (
  SELECT DISTINCT phase, CAST(NULL AS VARCHAR) AS lake FROM (SELECT phase FROM snap UNION ALL SELECT phase FROM delivery_plan) x
  UNION ALL SELECT phase, lake FROM lakes
),
tv AS (
  SELECT phase, CAST(NULL AS VARCHAR) AS lake, story_title, status, updated_raw FROM snap WHERE story_title IS NOT NULL
  UNION ALL SELECT phase, lake, story_title, status, updated_raw FROM snap WHERE story_title IS NOT NULL AND lake IS NOT NULL
),
titles AS (SELECT DISTINCT phase, lake, story_title FROM tv),
tp AS (SELECT phase, lake, count(*) AS stories, sum(CAST(CASE nullif(regexp_extract(story_title, 'TAMANHO:[\s\x{0B}\x{85}\p{Z}]*([PGM])', 1), '') WHEN 'P' THEN 3 WHEN 'M' THEN 5 WHEN 'G' THEN 8 ELSE 0 END AS BIGINT)) AS total FROM titles GROUP BY phase, lake),
totals AS (
  SELECT v.phase, v.lake, CAST(coalesce(tp.stories, 0) AS BIGINT) AS stories, CAST(coalesce(tp.total, 0) AS BIGINT) AS total
  FROM views v LEFT JOIN tp ON v.phase = tp.phase AND v.lake IS NOT DISTINCT FROM tp.lake
)
SELECT phase, lake, stories, total FROM totals
