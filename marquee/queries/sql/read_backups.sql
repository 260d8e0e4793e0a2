SELECT line_id, backup_id, doc_id IS NOT NULL AS valid, doc_id, release_id, year, week, title, takings, genres,
       enriched, n_cast
FROM backup_lines LEFT JOIN {{shared/backup_documents}} USING (line_id, backup_id)
