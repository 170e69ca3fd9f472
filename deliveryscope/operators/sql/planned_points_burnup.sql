-- Cumulative planned story points with the anchor row, per phase and lake view.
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
),
deadlines AS (SELECT phase, lake, max(due_date) AS deadline FROM pv GROUP BY phase, lake),
eligible AS (
  SELECT d.phase, d.lake FROM deadlines d JOIN totals t ON d.phase = t.phase AND d.lake IS NOT DISTINCT FROM t.lake
  WHERE d.deadline IS NOT NULL AND t.total > 0
),
ppl AS (
  SELECT pv.phase, pv.lake, pv.due_date AS day, sum(pv.points) AS points
  FROM pv JOIN eligible e ON pv.phase = e.phase AND pv.lake IS NOT DISTINCT FROM e.lake
  WHERE pv.due_date IS NOT NULL GROUP BY pv.phase, pv.lake, pv.due_date
)
SELECT phase, lake, day, false AS is_anchor,
       CAST(sum(points) OVER (PARTITION BY phase, lake ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS points_cum
FROM ppl
UNION ALL SELECT phase, lake, DATE '2026-03-13', true, CAST(0 AS BIGINT) FROM eligible
