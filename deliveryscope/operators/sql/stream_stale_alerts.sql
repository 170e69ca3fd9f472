-- Stale open critical subtasks of the current issue state.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, export_id DESC, page_no DESC, issue_id DESC, ingested_at DESC) AS rn
  FROM tracker_issues
),
curraw AS (SELECT * FROM ranked WHERE rn = 1),
now AS (SELECT CAST(max(fetched_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS now FROM tracker_issues),
k AS (
  SELECT issue_key, fields.project.key AS project_key, CASE WHEN regexp_matches(upper(fields.summary), 'STORY[\s\x{0B}\x{85}\p{Z}]*BUG') THEN 'Story Bug' WHEN contains(upper(fields.summary), 'RN-FMK') THEN 'RN-FMK' WHEN regexp_matches(upper(fields.summary), '(^|[^\p{L}\p{N}_])RN([^\p{L}\p{N}_]|$)') THEN 'RN' ELSE 'Desenvolvimento/Outros' END AS category, fields.status.name AS status,
         CASE WHEN regexp_matches(regexp_replace(fields.created, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN try_cast(regexp_extract(regexp_replace(fields.created, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})T', 1) || ' ' || regexp_extract(regexp_replace(fields.created, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), 'T(\d{2}:\d{2}:\d{2}(\.\d+)?)', 1) AS TIMESTAMP) WHEN regexp_matches(regexp_replace(fields.created, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(regexp_replace(fields.created, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS TIMESTAMP) WHEN regexp_matches(regexp_replace(fields.created, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(regexp_replace(fields.created, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y') END AS created_local
  FROM curraw
  WHERE coalesce(fields.issuetype.name NOT IN ('Epic', 'Story'), true) AND NOT coalesce(fields.status.name IN ('Done', 'Closed', 'Resolved', 'Concluído', 'Concluida', 'Canceled', 'Cancelled', 'Cancelado'), false)
)
SELECT issue_key, project_key, category, status,
       CAST(floor(epoch_us(now.now - created_local) / 86400000000.0) AS BIGINT) AS days_open
FROM k, now
WHERE category IN ('Story Bug', 'RN', 'RN-FMK') AND created_local IS NOT NULL
  AND floor(epoch_us(now.now - created_local) / 86400000000.0) > 7
