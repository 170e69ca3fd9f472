-- Subtask KPIs, critical counters and stale count per phase and lake view.
WITH snap AS (
  SELECT CASE WHEN epic_key IN ('N/A', '') THEN NULL ELSE epic_key END AS epic_key, CASE WHEN story_key IN ('N/A', '') THEN NULL ELSE story_key END AS story_key, CASE WHEN story_title IN ('N/A', '') THEN NULL ELSE story_title END AS story_title, CASE WHEN lake IN ('N/A', '') THEN NULL ELSE lake END AS lake,
         issue_key, title, status, created_raw, updated_raw, subtask_count, category, phase
  FROM subtask_snapshot
),
v AS (
  SELECT phase, CAST(NULL AS VARCHAR) AS lake, status, category, created_raw FROM snap
  UNION ALL SELECT phase, lake, status, category, created_raw FROM snap WHERE lake IS NOT NULL
),
a AS (
  SELECT *, CAST(floor(epoch_us(TIMESTAMP '2026-03-20 12:00:00' - CASE WHEN regexp_matches(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN try_cast(regexp_extract(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})T', 1) || ' ' || regexp_extract(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), 'T(\d{2}:\d{2}:\d{2}(\.\d+)?)', 1) AS TIMESTAMP) WHEN regexp_matches(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS TIMESTAMP) WHEN regexp_matches(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(regexp_replace(created_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y') END) / 86400000000.0) AS BIGINT) AS days_open FROM v
),
c AS (
  SELECT phase, lake, count(*) AS total,
         count(*) FILTER (WHERE coalesce(status IN ('Done', 'Closed', 'Resolved', 'Concluído', 'Concluida', 'Canceled', 'Cancelled', 'Cancelado'), false)) AS closed,
         count(*) FILTER (WHERE coalesce(lower(status) = 'in progress', false)) AS in_progress,
         count(*) FILTER (WHERE category = 'Story Bug') AS story_bugs,
         count(*) FILTER (WHERE contains(category, 'RN')) AS business_rules,
         count(*) FILTER (WHERE NOT coalesce(status IN ('Done', 'Closed', 'Resolved', 'Concluído', 'Concluida', 'Canceled', 'Cancelled', 'Cancelado'), false) AND category IN ('Story Bug', 'RN', 'RN-FMK') AND days_open > 7) AS stale
  FROM a GROUP BY phase, lake
)
SELECT phase, lake, total, closed, total - closed AS pending, in_progress,
       100.0 * closed / total AS pct_closed, 100.0 * (total - closed) / total AS pct_pending, story_bugs, business_rules, stale
FROM c
