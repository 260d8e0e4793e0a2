WITH details AS (
    FROM week_docs WHERE director IS NOT NULL QUALIFY doc_id = max(doc_id) OVER (PARTITION BY release_id)),
kept AS (
    SELECT w.doc_id, w.release_id, w.year, w.week, w.takings, w.distributor,
           s.title, s.total_domestic, s.director, s.full_cast, s.main_cast
    FROM {{shared/latest_weeks}} w LEFT JOIN details d USING (release_id)
    JOIN week_docs s ON s.doc_id = coalesce(d.doc_id, w.doc_id)),
entries (doc_id, section, place, person_id, name) AS (
    SELECT doc_id, 'director', 1, director.director_id, director.name FROM kept
    UNION ALL SELECT doc_id, 'full', 1, unnest(full_cast).actor_id, unnest(full_cast).name FROM kept
    UNION ALL SELECT doc_id, 'main', generate_subscripts(main_cast, 1), unnest(main_cast).actor_id,
                     unnest(main_cast).name FROM kept),
renamed AS (
    SELECT doc_id, min(new_name) FILTER (section = 'director') AS director_name,
           list(new_name ORDER BY place) FILTER (section = 'main') AS main_names,
           count(*) FILTER (new_name IS DISTINCT FROM name)::INT AS n_renamed
    FROM (SELECT e.*, if(person_id IS NULL, e.name, p.name) AS new_name
          FROM entries e LEFT JOIN {{person_directory}} p USING (person_id))
    GROUP BY doc_id),
spellings AS (
    SELECT distributor, first_value(distributor) OVER (
               PARTITION BY lower(trim(distributor, ' ')) ORDER BY count(*) DESC, distributor) AS usual
    FROM week_docs GROUP BY distributor)
SELECT doc_id, release_id, year, week, takings, title, usual AS distributor, total_domestic, director_name,
       if(main_cast IS NULL, NULL, coalesce(main_names, [])) AS main_names, n_renamed
FROM kept JOIN renamed USING (doc_id) LEFT JOIN spellings USING (distributor)
