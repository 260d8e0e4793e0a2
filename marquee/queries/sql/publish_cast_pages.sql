WITH people AS (
    SELECT actor_id, name, img_link, count(*) AS n_films, min(release_id) FILTER (position = 1) AS newest_release_id
    FROM {{cast_filmography}} GROUP BY ALL),
genres AS (
    SELECT person_id AS actor_id, name, first(genre ORDER BY films DESC, genre) AS top_genre
    FROM {{person_genre_mix}} WHERE kind = 'actor' GROUP BY ALL),
years AS (
    SELECT actor_id, name, first(year ORDER BY takings DESC, year) AS best_year FROM {{cast_evolution}} GROUP BY ALL)
SELECT people.*, top_genre, coalesce(domestic, 0) AS domestic, coalesce(world, 0) AS world, share_pct, best_year
FROM people LEFT JOIN genres USING (actor_id, name) LEFT JOIN years USING (actor_id, name)
LEFT JOIN {{cast_totals}} USING (actor_id)
