SELECT release_id, title, if(isnan(rating), NULL, rating) AS rating, total_domestic, total_world,
       director.name AS director_name, genres, budget, country_origin,
       (max([year, week]) OVER release)[1] AS asof_year, (max([year, week]) OVER release)[2] AS asof_week
FROM week_docs WHERE director IS NOT NULL
WINDOW release AS (PARTITION BY release_id)
QUALIFY doc_id = max(doc_id) OVER release
