WITH entries AS (
    SELECT DISTINCT entry.actor_id, entry.name, entry.img_link, release_id, title, poster, release_date,
           total_domestic, total_world, genres, {{shared/released_on}} AS released_on
    FROM (SELECT *, unnest(full_cast) AS entry FROM week_docs)
    WHERE entry.actor_id IS NOT NULL AND entry.name <> ''),
films AS (SELECT * FROM entries QUALIFY img_link IS NOT DISTINCT FROM min(img_link) OVER (PARTITION BY actor_id, name))
SELECT *, rank() OVER (PARTITION BY actor_id, name ORDER BY released_on DESC NULLS LAST, release_id) AS position
FROM films
