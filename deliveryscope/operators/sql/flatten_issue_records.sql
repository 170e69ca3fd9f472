-- Every exported issue document as one typed flat row.
SELECT issue_key, issue_id, export_id, page_no,
       CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS fetched_at,
       CAST(ingested_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingested_at,
       fields.summary AS summary, fields.status.name AS status, fields.project.key AS project_key,
       fields.issuetype.name AS issue_type, fields.parent.key AS parent_key,
       fields.parent.fields.summary AS parent_summary, fields.priority.name AS priority,
       CASE WHEN regexp_matches(fields.created, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN (try_cast(CASE WHEN regexp_matches(fields.created, '(Z|[+-]\d{2}:?\d{2})$') THEN fields.created ELSE fields.created || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS created_at, CASE WHEN regexp_matches(fields.updated, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN (try_cast(CASE WHEN regexp_matches(fields.updated, '(Z|[+-]\d{2}:?\d{2})$') THEN fields.updated ELSE fields.updated || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS updated_at,
       CASE WHEN regexp_matches(fields.resolutiondate, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN (try_cast(CASE WHEN regexp_matches(fields.resolutiondate, '(Z|[+-]\d{2}:?\d{2})$') THEN fields.resolutiondate ELSE fields.resolutiondate || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS resolved_at, CASE WHEN regexp_matches(regexp_replace(fields.created, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN try_cast(regexp_extract(regexp_replace(fields.created, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})T', 1) || ' ' || regexp_extract(regexp_replace(fields.created, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), 'T(\d{2}:\d{2}:\d{2}(\.\d+)?)', 1) AS TIMESTAMP) WHEN regexp_matches(regexp_replace(fields.created, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_cast(regexp_replace(fields.created, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS TIMESTAMP) WHEN regexp_matches(regexp_replace(fields.created, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_strptime(regexp_replace(fields.created, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '%d/%m/%Y') END AS created_local
FROM tracker_issues
