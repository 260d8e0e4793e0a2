SELECT * FROM {{shared/backup_documents}}
WHERE backup_id IN (SELECT backup_id FROM {{backup_status}} WHERE action <> 'keep')
  AND doc_id NOT IN (SELECT doc_id FROM week_docs)
QUALIFY line_id = min(line_id) OVER (PARTITION BY doc_id)
