SELECT doc_id, release_id, item_id, title, rating, budget, genres, total_domestic, director_name, n_cast, n_main
FROM {{shared/enriched_docs}}
