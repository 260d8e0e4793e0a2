SELECT year, row_number() OVER (PARTITION BY year ORDER BY sum(takings) DESC, director_id, name) AS position,
       director_id, name, sum(takings)::BIGINT AS takings
FROM (SELECT DISTINCT year, director.director_id, director.name, release_id, title FROM week_docs)
JOIN {{release_ranking_every_year}} USING (year, release_id)
GROUP BY year, director_id, name
