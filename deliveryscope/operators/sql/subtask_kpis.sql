-- Subtask counts and shares per phase and lake view.
WITH snap AS (
  SELECT CASE WHEN epic_key IN ('N/A', '') THEN NULL ELSE epic_key END AS epic_key, CASE WHEN story_key IN ('N/A', '') THEN NULL ELSE story_key END AS story_key, CASE WHEN story_title IN ('N/A', '') THEN NULL ELSE story_title END AS story_title, CASE WHEN lake IN ('N/A', '') THEN NULL ELSE lake END AS lake,
         issue_key, title, status, created_raw, updated_raw, subtask_count, category, phase
  FROM subtask_snapshot
),
v AS (
  SELECT phase, CAST(NULL AS VARCHAR) AS lake, status FROM snap
  UNION ALL SELECT phase, lake, status FROM snap WHERE lake IS NOT NULL
),
c AS (
  SELECT phase, lake, count(*) AS total,
         count(*) FILTER (WHERE coalesce(status IN ('Done', 'Closed', 'Resolved', 'Concluído', 'Concluida', 'Canceled', 'Cancelled', 'Cancelado'), false)) AS closed,
         count(*) FILTER (WHERE coalesce(lower(status) = 'in progress', false)) AS in_progress
  FROM v GROUP BY phase, lake
)
SELECT phase, lake, total, closed, total - closed AS pending, in_progress,
       100.0 * closed / total AS pct_closed, 100.0 * (total - closed) / total AS pct_pending
FROM c
