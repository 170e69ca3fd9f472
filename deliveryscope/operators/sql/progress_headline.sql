-- Planned versus actual completion per phase, as of 2026-03-20.
WITH p AS (
  SELECT phase,
         count(*) FILTER (WHERE (CASE WHEN regexp_matches(regexp_replace(due_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(regexp_replace(due_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y') AS DATE) WHEN regexp_matches(regexp_replace(due_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(regexp_replace(due_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '%Y-%m-%d') AS DATE) END) <= DATE '2026-03-20') AS due_rows,
         count(DISTINCT plan_id) AS ids
  FROM delivery_plan GROUP BY phase
),
s AS (
  SELECT phase, count(*) FILTER (WHERE coalesce(lower(regexp_replace(status, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) IN ('done', 'closed', 'resolved', 'concluído', 'concluida', 'canceled', 'cancelled'), false)) AS delivered, count(*) AS n
  FROM subtask_snapshot GROUP BY phase
),
b AS (
  SELECT coalesce(p.phase, s.phase) AS phase,
         CASE WHEN coalesce(p.ids, 0) > 0 THEN 100.0 * p.due_rows / p.ids ELSE 0.0 END AS planned_pct,
         CASE WHEN coalesce(s.n, 0) > 0 THEN 100.0 * s.delivered / s.n ELSE 0.0 END AS actual_pct
  FROM p FULL OUTER JOIN s ON p.phase = s.phase
)
SELECT phase, planned_pct, actual_pct, actual_pct - planned_pct AS gap FROM b
