SELECT backup_id, announced AS expected, count(line_id) AS n_lines, count(DISTINCT lines.doc_id) AS delivered,
       count(DISTINCT week_docs.doc_id) AS in_store, coalesce(in_store >= announced, false) AS complete
FROM {{backup_status}} LEFT JOIN {{read_backups}} lines USING (backup_id)
LEFT JOIN week_docs ON week_docs.doc_id = lines.doc_id
GROUP BY backup_id, announced
