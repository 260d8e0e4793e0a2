SELECT year, row_number() OVER (PARTITION BY year ORDER BY sum(takings) DESC, actor_id, name) AS position,
       actor_id, name, sum(takings)::BIGINT AS takings
FROM (SELECT DISTINCT year, actor_id, name, release_id, title FROM {{shared/leads}})
JOIN {{release_ranking_every_year}} USING (year, release_id)
GROUP BY year, actor_id, name
