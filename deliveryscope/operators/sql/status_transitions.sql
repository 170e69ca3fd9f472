-- Observed status changes per issue.
WITH h AS (
  SELECT DISTINCT issue_key, CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS fetched_at, export_id, page_no, fields.status.name AS status
  FROM tracker_issues WHERE fields.status.name IS NOT NULL
),
l AS (
  SELECT *, lag(status) OVER w AS from_status, lag(fetched_at) OVER w AS seen_from
  FROM h WINDOW w AS (PARTITION BY issue_key ORDER BY fetched_at, export_id, page_no)
)
SELECT issue_key, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at, export_id, page_no) AS seq,
       from_status, status AS to_status, seen_from, fetched_at AS seen_to
FROM l WHERE from_status IS NOT NULL AND from_status <> status
