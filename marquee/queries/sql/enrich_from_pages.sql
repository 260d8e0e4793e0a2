WITH release_items AS (
    SELECT * FROM {{shared/page_items}} WHERE release_id IN (SELECT release_id FROM week_docs WHERE director IS NULL))
SELECT doc_id, release_id, item_id IS NOT NULL AS updated, title, rating, running_time, genres, total_domestic,
       director_name, n_cast, n_main
FROM {{shared/enriched_docs}}
