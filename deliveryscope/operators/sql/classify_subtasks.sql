-- Category of each distinct subtask title.
SELECT title, CASE WHEN regexp_matches(upper(title), 'STORY[\s\x{0B}\x{85}\p{Z}]*BUG') THEN 'Story Bug' WHEN contains(upper(title), 'RN-FMK') THEN 'RN-FMK' WHEN regexp_matches(upper(title), '(^|[^\p{L}\p{N}_])RN([^\p{L}\p{N}_]|$)') THEN 'RN' ELSE 'Desenvolvimento/Outros' END AS category FROM (SELECT DISTINCT title FROM subtask_snapshot) t
