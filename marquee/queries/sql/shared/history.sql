SELECT *, row_number() OVER (PARTITION BY release_id ORDER BY year, week, doc_id) AS position FROM week_docs
