WITH listed AS (
    SELECT 'actor' AS kind, actor_id AS person_id, name, unnest(genres) AS genre FROM {{cast_filmography}}
    UNION ALL
    SELECT 'director', director_id, name, unnest(genres) FROM {{director_filmography}})
SELECT kind, person_id, name, genre, count(*) AS films,
       count(*) / sum(count(*)) OVER (PARTITION BY kind, person_id, name) AS share
FROM listed GROUP BY kind, person_id, name, genre
