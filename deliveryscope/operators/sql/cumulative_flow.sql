-- Issues per status at the end of every day, each day looked up in the export history.
WITH times AS (
  SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetched_day FROM tracker_issues
),
days AS (
  SELECT CAST(unnest(generate_series(min(fetched_day), max(fetched_day), INTERVAL 1 DAY)) AS DATE) AS day FROM times
),
states AS (
  SELECT day, issue_key, fields,
         row_number() OVER (PARTITION BY day, issue_key ORDER BY fetched_at DESC, export_id DESC, page_no DESC, issue_id DESC, ingested_at DESC, fields DESC) AS newest
  FROM days JOIN times ON fetched_day <= day
)
SELECT fields.project.key AS project_key, fields.issuetype.name AS issue_type, day, fields.status.name AS status, count(*) AS issues
FROM states WHERE newest = 1 GROUP BY ALL
