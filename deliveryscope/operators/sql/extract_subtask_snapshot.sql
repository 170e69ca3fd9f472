-- Subtask snapshot rows rebuilt from the exports for every project with a phase.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, export_id DESC, page_no DESC, issue_id DESC, ingested_at DESC) AS rn
  FROM tracker_issues
),
curraw AS (SELECT * FROM ranked WHERE rn = 1),
epics AS (
  SELECT c.issue_key, p.phase FROM curraw c JOIN tracker_projects p ON c.fields.project.key = p.project_key
  WHERE p.phase IS NOT NULL AND c.fields.issuetype.name = 'Epic'
),
stories AS (
  SELECT c.issue_key, c.fields.parent.key AS epic_key, e.phase FROM curraw c JOIN epics e ON c.fields.parent.key = e.issue_key
  WHERE c.fields.issuetype.name = 'Story'
)
SELECT s.phase, s.epic_key, c.fields.parent.key AS story_key, c.fields.parent.fields.summary AS story_title,
       nullif(CASE WHEN contains(regexp_replace(nullif(regexp_extract(c.fields.parent.fields.summary, '\[([^\n]+?)\]', 1), ''), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '-') THEN regexp_replace(split_part(regexp_replace(nullif(regexp_extract(c.fields.parent.fields.summary, '\[([^\n]+?)\]', 1), ''), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '-', 1), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') ELSE regexp_replace(nullif(regexp_extract(c.fields.parent.fields.summary, '\[([^\n]+?)\]', 1), ''), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') END, '') AS lake, c.issue_key, c.fields.summary AS title,
       c.fields.status.name AS status, c.fields.created AS created_raw, c.fields.updated AS updated_raw,
       CAST(0 AS INTEGER) AS subtask_count, CASE WHEN regexp_matches(upper(c.fields.summary), 'STORY[\s\x{0B}\x{85}\p{Z}]*BUG') THEN 'Story Bug' WHEN contains(upper(c.fields.summary), 'RN-FMK') THEN 'RN-FMK' WHEN regexp_matches(upper(c.fields.summary), '(^|[^\p{L}\p{N}_])RN([^\p{L}\p{N}_]|$)') THEN 'RN' ELSE 'Desenvolvimento/Outros' END AS category
FROM curraw c JOIN stories s ON c.fields.parent.key = s.issue_key
