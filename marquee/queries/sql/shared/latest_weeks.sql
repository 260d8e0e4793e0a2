SELECT * FROM week_docs QUALIFY doc_id = max(doc_id) OVER (PARTITION BY release_id, year, week)
