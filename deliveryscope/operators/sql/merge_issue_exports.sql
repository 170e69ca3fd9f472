-- Current state per issue key across all exports.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, export_id DESC, page_no DESC, issue_id DESC, ingested_at DESC) AS rn
  FROM tracker_issues
),
cur AS (
  SELECT issue_key, issue_id, fields.project.key AS project_key, fields.issuetype.name AS issue_type,
         fields.summary AS summary, fields.status.name AS status,
         CASE WHEN regexp_matches(fields.created, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN (try_cast(CASE WHEN regexp_matches(fields.created, '(Z|[+-]\d{2}:?\d{2})$') THEN fields.created ELSE fields.created || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS created_at, CASE WHEN regexp_matches(fields.updated, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN (try_cast(CASE WHEN regexp_matches(fields.updated, '(Z|[+-]\d{2}:?\d{2})$') THEN fields.updated ELSE fields.updated || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS updated_at,
         fields.parent.key AS parent_key, CASE WHEN regexp_matches(fields.resolutiondate, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN (try_cast(CASE WHEN regexp_matches(fields.resolutiondate, '(Z|[+-]\d{2}:?\d{2})$') THEN fields.resolutiondate ELSE fields.resolutiondate || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS resolved_at,
         fields.priority.name AS priority, export_id, CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS fetched_at
  FROM ranked WHERE rn = 1
)
SELECT * FROM cur
