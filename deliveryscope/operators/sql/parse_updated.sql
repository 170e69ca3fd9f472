-- Instant and UTC day of each distinct update text.
SELECT updated_raw, CASE WHEN regexp_matches(updated_raw, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN (try_cast(CASE WHEN regexp_matches(updated_raw, '(Z|[+-]\d{2}:?\d{2})$') THEN updated_raw ELSE updated_raw || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS updated_at, CAST(CASE WHEN regexp_matches(updated_raw, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$') THEN (try_cast(CASE WHEN regexp_matches(updated_raw, '(Z|[+-]\d{2}:?\d{2})$') THEN updated_raw ELSE updated_raw || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS DATE) AS updated_day
FROM (SELECT DISTINCT updated_raw FROM subtask_snapshot WHERE updated_raw IS NOT NULL) t
