SELECT *, count(*) OVER (PARTITION BY actor_id, name, img_link) AS n_films
FROM (SELECT DISTINCT entry.actor_id, entry.name, entry.img_link, release_id, title
      FROM (SELECT release_id, title, unnest(full_cast) AS entry FROM week_docs)
      WHERE regexp_matches(entry.name, 'Va| Mo[lr]'))
