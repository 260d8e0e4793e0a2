SELECT doc_id, release_id, item_id, title, rating, total_domestic, total_world, director_name, n_cast
FROM {{shared/enriched_docs}}
