SELECT director_id, count(*) AS n_films, coalesce(sum(total_domestic), 0)::BIGINT AS domestic,
       coalesce(sum(total_world), 0)::BIGINT AS world,
       trunc(domestic::DOUBLE / nullif(world, 0) * 100)::BIGINT AS share_pct
FROM (SELECT DISTINCT director.director_id, release_id, title, total_domestic, total_world FROM week_docs)
WHERE director_id IS NOT NULL GROUP BY director_id
