-- Story titles delivered whole, with time and points.
WITH snap AS (
  SELECT CASE WHEN epic_key IN ('N/A', '') THEN NULL ELSE epic_key END AS epic_key, CASE WHEN story_key IN ('N/A', '') THEN NULL ELSE story_key END AS story_key, CASE WHEN story_title IN ('N/A', '') THEN NULL ELSE story_title END AS story_title, CASE WHEN lake IN ('N/A', '') THEN NULL ELSE lake END AS lake,
         issue_key, title, status, created_raw, updated_raw, subtask_count, category, phase
  FROM subtask_snapshot
),
tv AS (
  SELECT phase, CAST(NULL AS VARCHAR) AS lake, story_title, status, updated_raw FROM snap WHERE story_title IS NOT NULL
  UNION ALL SELECT phase, lake, story_title, status, updated_raw FROM snap WHERE story_title IS NOT NULL AND lake IS NOT NULL
),
dsp AS (
  SELECT phase, lake, story_title, max(CASE WHEN regexp_matches(updated_raw, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN (try_cast(CASE WHEN regexp_matches(updated_raw, '(Z|[+-]\d{2}:?\d{2})$') THEN updated_raw ELSE updated_raw || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END) AS delivered_at
  FROM tv GROUP BY phase, lake, story_title
  HAVING bool_and(coalesce(lower(regexp_replace(status, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) IN ('done', 'closed', 'resolved', 'concluído', 'concluida', 'canceled', 'cancelled'), false)) AND max(CASE WHEN regexp_matches(updated_raw, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN (try_cast(CASE WHEN regexp_matches(updated_raw, '(Z|[+-]\d{2}:?\d{2})$') THEN updated_raw ELSE updated_raw || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END) IS NOT NULL
)
SELECT phase, lake, story_title, delivered_at, CAST(delivered_at AS DATE) AS delivered_day, CAST(CASE nullif(regexp_extract(story_title, 'TAMANHO:[\s\x{0B}\x{85}\p{Z}]*([PGM])', 1), '') WHEN 'P' THEN 3 WHEN 'M' THEN 5 WHEN 'G' THEN 8 ELSE 0 END AS BIGINT) AS points FROM dsp
