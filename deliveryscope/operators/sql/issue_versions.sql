-- Dated versions of every issue: runs of rows that agree on title, status, type and parent.
WITH seen AS (
  SELECT DISTINCT issue_key, fetched_at, export_id, page_no, issue_id, ingested_at, fields FROM tracker_issues
),
placed AS (
  SELECT issue_key, fetched_at, fields.summary AS summary, fields.status.name AS status,
         fields.issuetype.name AS issue_type, fields.parent.key AS parent_key,
         row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at, export_id, page_no, issue_id, ingested_at, fields) AS pos
  FROM seen
),
marked AS (
  SELECT b.*, CASE WHEN a.pos IS NOT NULL AND a.summary IS NOT DISTINCT FROM b.summary AND a.status IS NOT DISTINCT FROM b.status
                        AND a.issue_type IS NOT DISTINCT FROM b.issue_type AND a.parent_key IS NOT DISTINCT FROM b.parent_key
                   THEN 0 ELSE 1 END AS starts
  FROM placed b LEFT JOIN placed a ON a.issue_key = b.issue_key AND a.pos = b.pos - 1
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY issue_key ORDER BY pos) AS version FROM marked
),
versions AS (
  SELECT issue_key, version, any_value(summary) AS summary, any_value(status) AS status, any_value(issue_type) AS issue_type,
         any_value(parent_key) AS parent_key, min(fetched_at) AS valid_from, count(*) AS observations
  FROM numbered GROUP BY issue_key, version
)
SELECT issue_key, version, summary, status, issue_type, parent_key, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(version) OVER w IS NULL AS is_current, observations
FROM versions WINDOW w AS (PARTITION BY issue_key ORDER BY version)
