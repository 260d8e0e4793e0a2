SELECT doc_id, release_id, year, week, title, takings, takings_cumul, len(full_cast)::INT AS n_cast,
       NULL::BIGINT AS backup_id
FROM week_docs
UNION ALL
SELECT doc_id, release_id, year, week, title, takings, takings_cumul, n_cast, backup_id
FROM {{shared/restored_documents}}
