SELECT actor_id, count(*) AS n_films, coalesce(sum(total_domestic), 0)::BIGINT AS domestic,
       coalesce(sum(total_world), 0)::BIGINT AS world,
       trunc(domestic::DOUBLE / nullif(world, 0) * 100)::BIGINT AS share_pct
FROM (SELECT DISTINCT actor_id, release_id, title, total_domestic, total_world FROM {{shared/leads}})
WHERE actor_id IS NOT NULL GROUP BY actor_id
