-- Length of the ended stays in each status, and the stays that still run.
WITH seen AS (
  SELECT DISTINCT issue_key, fetched_at, export_id, page_no, issue_id, ingested_at, fields
  FROM tracker_issues WHERE fields.status.name IS NOT NULL
),
placed AS (
  SELECT issue_key, fetched_at, fields.status.name AS status, fields.project.key AS project_key, fields.issuetype.name AS issue_type,
         row_number() OVER w AS pos, lag(fields.status.name) OVER w AS before
  FROM seen WINDOW w AS (PARTITION BY issue_key ORDER BY fetched_at, export_id, page_no, issue_id, ingested_at, fields)
),
stays AS (
  SELECT *, epoch_us(lead(fetched_at) OVER (PARTITION BY issue_key ORDER BY pos)) - epoch_us(fetched_at) AS micros
  FROM placed WHERE before IS DISTINCT FROM status
)
SELECT project_key, issue_type, status, count(micros) AS ended, count(*) - count(micros) AS waiting,
       quantile_cont(micros / 86400000000.0, 0.5) AS median_days, quantile_cont(micros / 86400000000.0, 0.9) AS p90_days
FROM stays GROUP BY project_key, issue_type, status
