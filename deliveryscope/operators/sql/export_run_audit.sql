-- Validation of every extraction run.
WITH r AS (
  SELECT export_id, count(*) AS n, count(DISTINCT issue_key) AS distinct_issues, count(DISTINCT page_no) AS pages_seen,
         CAST(min(fetched_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_fetched_at,
         CAST(max(fetched_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_fetched_at
  FROM tracker_issues GROUP BY export_id
),
d AS (SELECT export_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM tracker_issues) x GROUP BY export_id),
w AS (
  SELECT t.export_id, count(*) FILTER (WHERE t.fields.project.key IS DISTINCT FROM e.project_key) AS wrong_project
  FROM tracker_issues t JOIN export_runs e ON t.export_id = e.export_id GROUP BY t.export_id
),
res AS (SELECT resumed_from AS export_id, min(export_id) AS resumed_by FROM export_runs WHERE resumed_from IS NOT NULL GROUP BY resumed_from)
SELECT e.export_id, e.project_key, e.outcome, coalesce(r.n, 0) AS rows, coalesce(r.distinct_issues, 0) AS distinct_issues,
       coalesce(r.n, 0) - coalesce(d.distinct_rows, 0) AS repeated_rows, coalesce(r.pages_seen, 0) AS pages_seen,
       r.first_fetched_at, r.last_fetched_at, res.resumed_by, coalesce(w.wrong_project, 0) AS wrong_project
FROM export_runs e LEFT JOIN r ON e.export_id = r.export_id LEFT JOIN d ON e.export_id = d.export_id
LEFT JOIN w ON e.export_id = w.export_id LEFT JOIN res ON e.export_id = res.export_id
