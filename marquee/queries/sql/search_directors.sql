SELECT *, count(*) OVER (PARTITION BY director_id, name) AS n_films
FROM (SELECT DISTINCT director.director_id, director.name, release_id, title
      FROM week_docs WHERE regexp_matches(director.name, 'Va|ou[lr]'))
