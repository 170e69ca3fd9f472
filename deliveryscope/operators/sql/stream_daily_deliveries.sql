-- Delivered current issues per project and UTC day.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, export_id DESC, page_no DESC, issue_id DESC, ingested_at DESC) AS rn
  FROM tracker_issues
),
curraw AS (SELECT * FROM ranked WHERE rn = 1)
SELECT fields.project.key AS project_key, CAST(CASE WHEN regexp_matches(fields.updated, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN (try_cast(CASE WHEN regexp_matches(fields.updated, '(Z|[+-]\d{2}:?\d{2})$') THEN fields.updated ELSE fields.updated || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS DATE) AS day, count(*) AS delivered
FROM curraw WHERE coalesce(lower(regexp_replace(fields.status.name, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) IN ('done', 'closed', 'resolved', 'concluído', 'concluida', 'canceled', 'cancelled'), false) AND CASE WHEN regexp_matches(fields.updated, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN (try_cast(CASE WHEN regexp_matches(fields.updated, '(Z|[+-]\d{2}:?\d{2})$') THEN fields.updated ELSE fields.updated || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END IS NOT NULL
GROUP BY fields.project.key, CAST(CASE WHEN regexp_matches(fields.updated, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN (try_cast(CASE WHEN regexp_matches(fields.updated, '(Z|[+-]\d{2}:?\d{2})$') THEN fields.updated ELSE fields.updated || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS DATE)
