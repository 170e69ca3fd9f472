-- Snapshot lines recovered by the five-fields-at-each-end rule.
WITH lines0 AS (
  SELECT DISTINCT file_name, line_no, line FROM snapshot_lines
),
lines AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_name) AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line,
         line_no = min(line_no) OVER (PARTITION BY file_name) AS is_first
  FROM lines0
),
rp AS (
  SELECT file_name, line_no, string_split(line, ',') AS p FROM lines WHERE line <> '' AND line <> 'Epico,Historia,Titulo Historia,Data-Lake,Chave,Titulo,Status,Data Criacao,Data Atualizacao,Quantidade Subtarefas,Categoria_Analise'
),
rp2 AS (
  SELECT file_name, line_no, p, len(p) AS n,
         regexp_replace(array_to_string(p[6:len(p) - 5], ','), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS mid
  FROM rp WHERE len(p) >= 11
),
repaired AS (
  SELECT file_name, line_no,
         list_concat(p[1:5], [CASE WHEN starts_with(mid, '"') AND ends_with(mid, '"') AND length(mid) >= 2 THEN substr(mid, 2, length(mid) - 2) ELSE mid END], p[n - 4:n]) AS f
  FROM rp2
)
SELECT file_name, line_no, CASE WHEN f[1] IN ('N/A', '') THEN NULL ELSE f[1] END AS epic_key, CASE WHEN f[2] IN ('N/A', '') THEN NULL ELSE f[2] END AS story_key, CASE WHEN f[3] IN ('N/A', '') THEN NULL ELSE f[3] END AS story_title, CASE WHEN f[4] IN ('N/A', '') THEN NULL ELSE f[4] END AS lake, CASE WHEN f[5] IN ('N/A', '') THEN NULL ELSE f[5] END AS issue_key, CASE WHEN f[6] IN ('N/A', '') THEN NULL ELSE f[6] END AS title, CASE WHEN f[7] IN ('N/A', '') THEN NULL ELSE f[7] END AS status, CASE WHEN f[8] IN ('N/A', '') THEN NULL ELSE f[8] END AS created_raw, CASE WHEN f[9] IN ('N/A', '') THEN NULL ELSE f[9] END AS updated_raw, CASE WHEN regexp_matches(CASE WHEN f[10] IN ('N/A', '') THEN NULL ELSE f[10] END, '^[+-]?\d+$') THEN try_cast(CASE WHEN f[10] IN ('N/A', '') THEN NULL ELSE f[10] END AS INTEGER) END AS subtask_count, CASE WHEN f[11] IN ('N/A', '') THEN NULL ELSE f[11] END AS category FROM repaired
