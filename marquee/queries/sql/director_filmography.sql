WITH films AS (
    SELECT DISTINCT director.director_id, director.name, release_id, title, poster, release_date,
           total_domestic, total_world, genres, {{shared/released_on}} AS released_on
    FROM week_docs WHERE director.director_id IS NOT NULL AND director.name <> '')
SELECT *, rank() OVER (PARTITION BY director_id, name ORDER BY released_on DESC NULLS LAST, release_id) AS position
FROM films
