-- Issues per tree level for every project.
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
),
epics AS (SELECT issue_key, project_key FROM cur WHERE issue_type = 'Epic'),
stories AS (
  SELECT c.issue_key, c.parent_key AS epic_key FROM cur c JOIN epics e ON c.parent_key = e.issue_key AND c.project_key = e.project_key
  WHERE c.issue_type = 'Story'
),
h AS (
  SELECT c.issue_key, c.project_key, c.issue_type,
         CASE WHEN c.issue_type = 'Epic' THEN 'epic' WHEN own.issue_key IS NOT NULL THEN 'story'
              WHEN par.issue_key IS NOT NULL THEN 'subtask' ELSE 'other' END AS level,
         CASE WHEN c.issue_type = 'Epic' THEN NULL WHEN own.issue_key IS NOT NULL THEN c.issue_key
              WHEN par.issue_key IS NOT NULL THEN c.parent_key END AS story_key,
         CASE WHEN c.issue_type = 'Epic' THEN c.issue_key WHEN own.issue_key IS NOT NULL THEN own.epic_key
              WHEN par.issue_key IS NOT NULL THEN par.epic_key END AS epic_key
  FROM cur c LEFT JOIN stories own ON c.issue_key = own.issue_key LEFT JOIN stories par ON c.parent_key = par.issue_key
),
c AS (
  SELECT project_key, count(*) AS issues, count(*) FILTER (WHERE level = 'epic') AS epics,
         count(*) FILTER (WHERE level = 'story') AS stories, count(*) FILTER (WHERE level = 'subtask') AS subtasks,
         count(*) FILTER (WHERE level = 'other') AS other
  FROM h GROUP BY project_key
)
SELECT p.project_key, coalesce(issues, 0) AS issues, coalesce(epics, 0) AS epics, coalesce(stories, 0) AS stories,
       coalesce(subtasks, 0) AS subtasks, coalesce(other, 0) AS other,
       CAST(CASE WHEN coalesce(issues, 0) > 0 THEN floor(100.0 * (epics + stories + subtasks) / issues) ELSE 0 END AS BIGINT) AS pct_in_tree
FROM tracker_projects p LEFT JOIN c ON p.project_key = c.project_key
