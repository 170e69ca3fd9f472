-- Rows per export run that landed after a newer copy of the same issue.
WITH t AS (SELECT issue_key, export_id, fetched_at, ingested_at FROM tracker_issues),
late AS (
  SELECT t.*, EXISTS (SELECT 1 FROM t o WHERE o.issue_key = t.issue_key AND o.fetched_at > t.fetched_at AND o.ingested_at < t.ingested_at) AS is_late
  FROM t
)
SELECT export_id, count(*) AS rows, count(*) FILTER (WHERE is_late) AS late_rows,
       max(epoch_us(ingested_at) - epoch_us(fetched_at)) / 3600000000.0 AS max_delay_hours
FROM late GROUP BY export_id
