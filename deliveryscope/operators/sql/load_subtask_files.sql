-- Snapshot files loaded: quoted records plus repaired ragged lines.
WITH lines0 AS (
  SELECT DISTINCT file_name, line_no, line FROM snapshot_lines
),
lines AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_name) AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line,
         line_no = min(line_no) OVER (PARTITION BY file_name) AS is_first
  FROM lines0
),
q1 AS (
  SELECT *, length(line) - length(replace(line, '"', '')) AS quotes FROM lines
),
q2 AS (
  SELECT *, coalesce(sum(quotes) OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM q1
),
q3 AS (
  SELECT *, max(CASE WHEN before % 2 = 0 THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec
  FROM q2
),
hdr AS (SELECT file_name, line = 'Epico,Historia,Titulo Historia,Data-Lake,Chave,Titulo,Status,Data Criacao,Data Atualizacao,Quantidade Subtarefas,Categoria_Analise' AS header_ok, line_no AS header_line FROM q3 WHERE is_first),
recs AS (
  SELECT file_name, rec AS line_no, string_agg(line, chr(10) ORDER BY line_no) AS record FROM q3 GROUP BY file_name, rec
),
parsed AS (
  SELECT r.file_name, r.line_no, r.record, h.header_ok, h.header_line,
         CASE WHEN regexp_full_match(r.record, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*')
              THEN list_transform(regexp_extract_all(r.record, '(?:^|,)((?:"(?:[^"]|"")*"|[^,"]*))', 1),
                                  lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END)
         END AS f
  FROM recs r JOIN hdr h ON r.file_name = h.file_name
),
checked AS (
  SELECT *,
         CASE WHEN NOT header_ok THEN 'bad_header'
              WHEN f IS NULL THEN 'malformed_quotes'
              WHEN len(f) > 11 THEN 'too_many_fields'
              WHEN len(f) < 11 THEN 'too_few_fields'
              WHEN f[10] NOT IN ('N/A', '') AND NOT regexp_matches(f[10], '^[+-]?\d+$') THEN 'bad_subtask_count' END AS reason
  FROM parsed
  WHERE line_no <> header_line AND record <> '' AND record <> 'Epico,Historia,Titulo Historia,Data-Lake,Chave,Titulo,Status,Data Criacao,Data Atualizacao,Quantidade Subtarefas,Categoria_Analise'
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
SELECT file_name, line_no, 'quoted' AS source, CASE WHEN f[1] IN ('N/A', '') THEN NULL ELSE f[1] END AS epic_key, CASE WHEN f[2] IN ('N/A', '') THEN NULL ELSE f[2] END AS story_key, CASE WHEN f[3] IN ('N/A', '') THEN NULL ELSE f[3] END AS story_title, CASE WHEN f[4] IN ('N/A', '') THEN NULL ELSE f[4] END AS lake, CASE WHEN f[5] IN ('N/A', '') THEN NULL ELSE f[5] END AS issue_key, CASE WHEN f[6] IN ('N/A', '') THEN NULL ELSE f[6] END AS title, CASE WHEN f[7] IN ('N/A', '') THEN NULL ELSE f[7] END AS status, CASE WHEN f[8] IN ('N/A', '') THEN NULL ELSE f[8] END AS created_raw, CASE WHEN f[9] IN ('N/A', '') THEN NULL ELSE f[9] END AS updated_raw, CASE WHEN regexp_matches(CASE WHEN f[10] IN ('N/A', '') THEN NULL ELSE f[10] END, '^[+-]?\d+$') THEN try_cast(CASE WHEN f[10] IN ('N/A', '') THEN NULL ELSE f[10] END AS INTEGER) END AS subtask_count, CASE WHEN f[11] IN ('N/A', '') THEN NULL ELSE f[11] END AS category FROM checked WHERE reason IS NULL
UNION ALL
SELECT r.file_name, r.line_no, 'repaired', CASE WHEN r.f[1] IN ('N/A', '') THEN NULL ELSE r.f[1] END AS epic_key, CASE WHEN r.f[2] IN ('N/A', '') THEN NULL ELSE r.f[2] END AS story_key, CASE WHEN r.f[3] IN ('N/A', '') THEN NULL ELSE r.f[3] END AS story_title, CASE WHEN r.f[4] IN ('N/A', '') THEN NULL ELSE r.f[4] END AS lake, CASE WHEN r.f[5] IN ('N/A', '') THEN NULL ELSE r.f[5] END AS issue_key, CASE WHEN r.f[6] IN ('N/A', '') THEN NULL ELSE r.f[6] END AS title, CASE WHEN r.f[7] IN ('N/A', '') THEN NULL ELSE r.f[7] END AS status, CASE WHEN r.f[8] IN ('N/A', '') THEN NULL ELSE r.f[8] END AS created_raw, CASE WHEN r.f[9] IN ('N/A', '') THEN NULL ELSE r.f[9] END AS updated_raw, CASE WHEN regexp_matches(CASE WHEN r.f[10] IN ('N/A', '') THEN NULL ELSE r.f[10] END, '^[+-]?\d+$') THEN try_cast(CASE WHEN r.f[10] IN ('N/A', '') THEN NULL ELSE r.f[10] END AS INTEGER) END AS subtask_count, CASE WHEN r.f[11] IN ('N/A', '') THEN NULL ELSE r.f[11] END AS category
FROM repaired r JOIN checked v ON r.file_name = v.file_name AND r.line_no = v.line_no WHERE v.reason = 'too_many_fields'
