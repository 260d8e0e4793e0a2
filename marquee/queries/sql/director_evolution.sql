SELECT director_id, name, year, sum(takings)::BIGINT AS takings
FROM (SELECT DISTINCT director.director_id, director.name, release_id FROM week_docs)
JOIN {{shared/evolution_values}} USING (release_id)
WHERE director_id IS NOT NULL AND name IS NOT NULL GROUP BY ALL
