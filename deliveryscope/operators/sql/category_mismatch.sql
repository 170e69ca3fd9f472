-- Written categories that differ from the title rules.
SELECT phase, category AS written, CASE WHEN regexp_matches(upper(title), 'STORY[\s\x{0B}\x{85}\p{Z}]*BUG') THEN 'Story Bug' WHEN contains(upper(title), 'RN-FMK') THEN 'RN-FMK' WHEN regexp_matches(upper(title), '(^|[^\p{L}\p{N}_])RN([^\p{L}\p{N}_]|$)') THEN 'RN' ELSE 'Desenvolvimento/Outros' END AS derived, count(*) AS n
FROM subtask_snapshot WHERE category IS DISTINCT FROM CASE WHEN regexp_matches(upper(title), 'STORY[\s\x{0B}\x{85}\p{Z}]*BUG') THEN 'Story Bug' WHEN contains(upper(title), 'RN-FMK') THEN 'RN-FMK' WHEN regexp_matches(upper(title), '(^|[^\p{L}\p{N}_])RN([^\p{L}\p{N}_]|$)') THEN 'RN' ELSE 'Desenvolvimento/Outros' END
GROUP BY phase, category, CASE WHEN regexp_matches(upper(title), 'STORY[\s\x{0B}\x{85}\p{Z}]*BUG') THEN 'Story Bug' WHEN contains(upper(title), 'RN-FMK') THEN 'RN-FMK' WHEN regexp_matches(upper(title), '(^|[^\p{L}\p{N}_])RN([^\p{L}\p{N}_]|$)') THEN 'RN' ELSE 'Desenvolvimento/Outros' END
