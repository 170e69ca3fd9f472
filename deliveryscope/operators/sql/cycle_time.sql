-- Creation to first observed delivery per delivered issue.
WITH d AS (
  SELECT issue_key, fields.issuetype.name AS issue_type, fields.created AS c, fields.updated AS u,
         row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at, export_id, page_no) AS rn
  FROM tracker_issues WHERE coalesce(lower(regexp_replace(fields.status.name, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) IN ('done', 'closed', 'resolved', 'concluído', 'concluida', 'canceled', 'cancelled'), false)
),
f AS (SELECT issue_key, issue_type, CASE WHEN regexp_matches(c, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN (try_cast(CASE WHEN regexp_matches(c, '(Z|[+-]\d{2}:?\d{2})$') THEN c ELSE c || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS created_at, CASE WHEN regexp_matches(u, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN (try_cast(CASE WHEN regexp_matches(u, '(Z|[+-]\d{2}:?\d{2})$') THEN u ELSE u || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS delivered_at FROM d WHERE rn = 1)
SELECT issue_key, issue_type, created_at, delivered_at,
       CAST(floor((epoch_us(delivered_at) - epoch_us(created_at)) / 86400000000.0) AS BIGINT) AS cycle_days
FROM f
