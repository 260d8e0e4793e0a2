SELECT *, rank() OVER (ORDER BY title, release_id) AS position
FROM (SELECT DISTINCT release_id, title, running_time, poster, summary, director.name AS director_name,
             director.director_id, release_date
      FROM week_docs WHERE regexp_matches(title, '^[MV]a|ou[lr]'))
