-- Expected cumulative story points from the anchor date to the deadline.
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
dsp AS (
  SELECT phase, lake, story_title, max(CASE WHEN regexp_matches(updated_raw, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN (try_cast(CASE WHEN regexp_matches(updated_raw, '(Z|[+-]\d{2}:?\d{2})$') THEN updated_raw ELSE updated_raw || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END) AS delivered_at
  FROM tv GROUP BY phase, lake, story_title
  HAVING bool_and(coalesce(lower(regexp_replace(status, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) IN ('done', 'closed', 'resolved', 'concluído', 'concluida', 'canceled', 'cancelled'), false)) AND max(CASE WHEN regexp_matches(updated_raw, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN (try_cast(CASE WHEN regexp_matches(updated_raw, '(Z|[+-]\d{2}:?\d{2})$') THEN updated_raw ELSE updated_raw || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END) IS NOT NULL
),
ppd AS (
  SELECT phase, lake, CAST(delivered_at AS DATE) AS day, CAST(sum(CAST(CASE nullif(regexp_extract(story_title, 'TAMANHO:[\s\x{0B}\x{85}\p{Z}]*([PGM])', 1), '') WHEN 'P' THEN 3 WHEN 'M' THEN 5 WHEN 'G' THEN 8 ELSE 0 END AS BIGINT)) AS BIGINT) AS points
  FROM dsp GROUP BY phase, lake, CAST(delivered_at AS DATE)
),
pb AS (
  SELECT phase, lake, day, row_number() OVER (PARTITION BY phase, lake ORDER BY day) - 1 AS idx,
         CAST(sum(points) OVER (PARTITION BY phase, lake ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS points_cum
  FROM ppd
),
deadlines AS (SELECT phase, lake, max(due_date) AS deadline FROM pv GROUP BY phase, lake),
pdl AS (SELECT phase, lake, count(*) AS m, max(points_cum) AS delivered, max(day) AS last_day, regr_slope(CAST(points_cum AS DOUBLE), CAST(idx AS DOUBLE)) AS slope FROM pb GROUP BY phase, lake),
psum AS (
  SELECT t.phase, t.lake, t.total, CAST(coalesce(p.delivered, 0) AS BIGINT) AS actual, p.last_day, d.deadline,
         CASE WHEN d.deadline IS NOT NULL AND coalesce(p.delivered, 0) > 0 AND coalesce(p.delivered, 0) < t.total
              THEN greatest(CASE WHEN p.m > 1 THEN p.slope ELSE CAST(p.delivered AS DOUBLE) END, 0.01) END AS pace
  FROM totals t
  LEFT JOIN pdl p ON t.phase = p.phase AND t.lake IS NOT DISTINCT FROM p.lake
  LEFT JOIN deadlines d ON t.phase = d.phase AND t.lake IS NOT DISTINCT FROM d.lake
),
anchored AS (SELECT phase, lake, DATE '2026-03-13' AS start, deadline, total FROM psum),
curve_base AS (
  SELECT phase, lake, start AS start, deadline AS deadline, total AS total, (deadline - start) + 1 AS n
  FROM anchored WHERE start IS NOT NULL AND deadline IS NOT NULL AND total > 0
)
SELECT phase, lake, CAST(step AS BIGINT) AS step,
       CASE WHEN n >= 2 THEN start + CAST(step AS INTEGER) WHEN step = 0 THEN start ELSE deadline END AS day,
       CASE WHEN n >= 2 THEN total * ((1.0 / (1.0 + exp(-8.0 * (step / (n - 1.0) - 0.4)))) - (1.0 / (1.0 + exp(-8.0 * (0.0 - 0.4)))))
                              / ((1.0 / (1.0 + exp(-8.0 * (1.0 - 0.4)))) - (1.0 / (1.0 + exp(-8.0 * (0.0 - 0.4)))))
            WHEN step = 0 THEN 0.0 ELSE CAST(total AS DOUBLE) END AS expected
FROM curve_base, generate_series(0, CASE WHEN n >= 2 THEN n - 1 ELSE 1 END) g(step)
