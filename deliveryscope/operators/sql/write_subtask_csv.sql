-- CSV records of the subtask snapshot per phase, header first.
SELECT DISTINCT phase, true AS is_header, 'Epico,Historia,Titulo Historia,Data-Lake,Chave,Titulo,Status,Data Criacao,Data Atualizacao,Quantidade Subtarefas,Categoria_Analise' AS record FROM subtask_snapshot
UNION ALL
SELECT phase, false, CASE WHEN contains(CASE WHEN epic_key IS NULL OR epic_key = '' THEN 'N/A' ELSE epic_key END, ',') OR contains(CASE WHEN epic_key IS NULL OR epic_key = '' THEN 'N/A' ELSE epic_key END, '"') OR contains(CASE WHEN epic_key IS NULL OR epic_key = '' THEN 'N/A' ELSE epic_key END, chr(10)) OR contains(CASE WHEN epic_key IS NULL OR epic_key = '' THEN 'N/A' ELSE epic_key END, chr(13)) THEN '"' || replace(CASE WHEN epic_key IS NULL OR epic_key = '' THEN 'N/A' ELSE epic_key END, '"', '""') || '"' ELSE CASE WHEN epic_key IS NULL OR epic_key = '' THEN 'N/A' ELSE epic_key END END || ',' || CASE WHEN contains(CASE WHEN story_key IS NULL OR story_key = '' THEN 'N/A' ELSE story_key END, ',') OR contains(CASE WHEN story_key IS NULL OR story_key = '' THEN 'N/A' ELSE story_key END, '"') OR contains(CASE WHEN story_key IS NULL OR story_key = '' THEN 'N/A' ELSE story_key END, chr(10)) OR contains(CASE WHEN story_key IS NULL OR story_key = '' THEN 'N/A' ELSE story_key END, chr(13)) THEN '"' || replace(CASE WHEN story_key IS NULL OR story_key = '' THEN 'N/A' ELSE story_key END, '"', '""') || '"' ELSE CASE WHEN story_key IS NULL OR story_key = '' THEN 'N/A' ELSE story_key END END || ',' || CASE WHEN contains(CASE WHEN story_title IS NULL OR story_title = '' THEN 'N/A' ELSE story_title END, ',') OR contains(CASE WHEN story_title IS NULL OR story_title = '' THEN 'N/A' ELSE story_title END, '"') OR contains(CASE WHEN story_title IS NULL OR story_title = '' THEN 'N/A' ELSE story_title END, chr(10)) OR contains(CASE WHEN story_title IS NULL OR story_title = '' THEN 'N/A' ELSE story_title END, chr(13)) THEN '"' || replace(CASE WHEN story_title IS NULL OR story_title = '' THEN 'N/A' ELSE story_title END, '"', '""') || '"' ELSE CASE WHEN story_title IS NULL OR story_title = '' THEN 'N/A' ELSE story_title END END || ',' || CASE WHEN contains(CASE WHEN lake IS NULL OR lake = '' THEN 'N/A' ELSE lake END, ',') OR contains(CASE WHEN lake IS NULL OR lake = '' THEN 'N/A' ELSE lake END, '"') OR contains(CASE WHEN lake IS NULL OR lake = '' THEN 'N/A' ELSE lake END, chr(10)) OR contains(CASE WHEN lake IS NULL OR lake = '' THEN 'N/A' ELSE lake END, chr(13)) THEN '"' || replace(CASE WHEN lake IS NULL OR lake = '' THEN 'N/A' ELSE lake END, '"', '""') || '"' ELSE CASE WHEN lake IS NULL OR lake = '' THEN 'N/A' ELSE lake END END || ',' || CASE WHEN contains(coalesce(issue_key, ''), ',') OR contains(coalesce(issue_key, ''), '"') OR contains(coalesce(issue_key, ''), chr(10)) OR contains(coalesce(issue_key, ''), chr(13)) THEN '"' || replace(coalesce(issue_key, ''), '"', '""') || '"' ELSE coalesce(issue_key, '') END || ',' || CASE WHEN contains(coalesce(title, ''), ',') OR contains(coalesce(title, ''), '"') OR contains(coalesce(title, ''), chr(10)) OR contains(coalesce(title, ''), chr(13)) THEN '"' || replace(coalesce(title, ''), '"', '""') || '"' ELSE coalesce(title, '') END || ',' || CASE WHEN contains(coalesce(status, ''), ',') OR contains(coalesce(status, ''), '"') OR contains(coalesce(status, ''), chr(10)) OR contains(coalesce(status, ''), chr(13)) THEN '"' || replace(coalesce(status, ''), '"', '""') || '"' ELSE coalesce(status, '') END || ',' || CASE WHEN contains(coalesce(created_raw, ''), ',') OR contains(coalesce(created_raw, ''), '"') OR contains(coalesce(created_raw, ''), chr(10)) OR contains(coalesce(created_raw, ''), chr(13)) THEN '"' || replace(coalesce(created_raw, ''), '"', '""') || '"' ELSE coalesce(created_raw, '') END || ',' || CASE WHEN contains(coalesce(updated_raw, ''), ',') OR contains(coalesce(updated_raw, ''), '"') OR contains(coalesce(updated_raw, ''), chr(10)) OR contains(coalesce(updated_raw, ''), chr(13)) THEN '"' || replace(coalesce(updated_raw, ''), '"', '""') || '"' ELSE coalesce(updated_raw, '') END || ',' || CASE WHEN contains(coalesce(CAST(subtask_count AS VARCHAR), ''), ',') OR contains(coalesce(CAST(subtask_count AS VARCHAR), ''), '"') OR contains(coalesce(CAST(subtask_count AS VARCHAR), ''), chr(10)) OR contains(coalesce(CAST(subtask_count AS VARCHAR), ''), chr(13)) THEN '"' || replace(coalesce(CAST(subtask_count AS VARCHAR), ''), '"', '""') || '"' ELSE coalesce(CAST(subtask_count AS VARCHAR), '') END || ',' || CASE WHEN contains(coalesce(category, ''), ',') OR contains(coalesce(category, ''), '"') OR contains(coalesce(category, ''), chr(10)) OR contains(coalesce(category, ''), chr(13)) THEN '"' || replace(coalesce(category, ''), '"', '""') || '"' ELSE coalesce(category, '') END FROM subtask_snapshot
