SELECT 'title_search' AS route, release_id AS page_key, title AS label FROM week_docs
UNION SELECT 'cast_search', unnest(full_cast).actor_id, unnest(full_cast).name FROM week_docs
UNION SELECT 'director_search', director.director_id, director.name FROM week_docs
