WITH people AS (
    SELECT director_id, name, count(*) AS n_films, list(release_id ORDER BY position) AS release_ids
    FROM {{director_filmography}} GROUP BY ALL),
genres AS (
    SELECT person_id AS director_id, name, first(genre ORDER BY films DESC, genre) AS top_genre
    FROM {{person_genre_mix}} WHERE kind = 'director' GROUP BY ALL),
years AS (
    SELECT director_id, name, first(year ORDER BY takings DESC, year) AS best_year
    FROM {{director_evolution}} GROUP BY ALL)
SELECT people.*, top_genre, domestic, world, share_pct, best_year
FROM people LEFT JOIN genres USING (director_id, name) JOIN years USING (director_id, name)
JOIN {{director_totals}} USING (director_id)
