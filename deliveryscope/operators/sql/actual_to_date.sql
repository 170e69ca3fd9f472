-- The credited part of each story burn-up, numbered by row.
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
s AS (
  SELECT phase, lake, issue_key, replace(replace(replace(trim(regexp_replace(replace(replace(upper(regexp_replace(nullif(regexp_extract(story_title, '\[([^\]]+)\]', 1), ''), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '[', ''), ']', ''), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')), ' - ', '-'), ' -', '-'), '- ', '-') AS story_id,
         coalesce(lower(regexp_replace(status, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) IN ('done', 'closed', 'resolved', 'concluído', 'concluida', 'canceled', 'cancelled'), false) AS is_delivered, CASE WHEN regexp_matches(updated_raw, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN (try_cast(CASE WHEN regexp_matches(updated_raw, '(Z|[+-]\d{2}:?\d{2})$') THEN updated_raw ELSE updated_raw || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS updated_at
  FROM snap
),
sv AS (
  SELECT phase, CAST(NULL AS VARCHAR) AS lake, issue_key, story_id, is_delivered, updated_at FROM s WHERE story_id IS NOT NULL
  UNION ALL SELECT phase, lake, issue_key, story_id, is_delivered, updated_at FROM s WHERE story_id IS NOT NULL AND lake IS NOT NULL
),
ps AS (
  SELECT sv.* FROM sv WHERE EXISTS (
    SELECT 1 FROM pv WHERE pv.phase = sv.phase AND pv.lake IS NOT DISTINCT FROM sv.lake AND pv.story_id = sv.story_id)
),
sizes AS (SELECT phase, lake, story_id, count(*) AS n FROM ps GROUP BY phase, lake, story_id),
weighted AS (
  SELECT ps.*, sizes.n,
         CASE WHEN ps.is_delivered AND ps.updated_at IS NOT NULL THEN 1.0 / sizes.n ELSE 0.0 END AS weight
  FROM ps JOIN sizes ON ps.phase = sizes.phase AND ps.lake IS NOT DISTINCT FROM sizes.lake AND ps.story_id = sizes.story_id
),
st AS (
  SELECT phase, lake, story_id, count(*) AS subtasks, bool_and(is_delivered) AS all_delivered, max(updated_at) AS delivered_at
  FROM ps GROUP BY phase, lake, story_id
),
done AS (SELECT * FROM st WHERE all_delivered AND delivered_at IS NOT NULL),
planned AS (
  SELECT phase, lake, due_date AS day, count(*) AS planned FROM pv WHERE due_date IS NOT NULL GROUP BY phase, lake, due_date
),
series AS (
  SELECT phase, lake, day, CAST(sum(planned) AS BIGINT) AS planned, CAST(sum(delivered) AS BIGINT) AS delivered,
         sum(partial) AS partial
  FROM (
    SELECT phase, lake, day, planned, 0 AS delivered, 0.0 AS partial FROM planned
    UNION ALL SELECT phase, lake, CAST(delivered_at AS DATE), 0, 1, 0.0 FROM done
    UNION ALL SELECT phase, lake, CAST(updated_at AS DATE), 0, 0, weight FROM weighted WHERE weight > 0
  ) u GROUP BY phase, lake, day
),
burnup AS (
  SELECT phase, lake, day, planned, delivered, partial,
         CAST(sum(planned) OVER w AS BIGINT) AS planned_cum,
         CAST(sum(delivered) OVER w AS BIGINT) AS delivered_cum,
         sum(partial) OVER w AS partial_cum
  FROM series
  WINDOW w AS (PARTITION BY phase, lake ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
lastc AS (SELECT phase, lake, max(day) AS last_day FROM series WHERE partial > 0 GROUP BY phase, lake)
SELECT b.phase, b.lake, b.day,
       row_number() OVER (PARTITION BY b.phase, b.lake ORDER BY b.day) - 1 AS idx, b.partial_cum
FROM burnup b JOIN lastc ON b.phase = lastc.phase AND b.lake IS NOT DISTINCT FROM lastc.lake
WHERE b.day <= lastc.last_day
