WITH credits AS (
    SELECT release_id, 'director' AS kind, director.director_id AS person_id, director.name FROM week_docs
    UNION SELECT release_id, 'full', unnest(full_cast).actor_id, unnest(full_cast).name FROM week_docs
    UNION SELECT release_id, 'main', actor_id, name FROM {{shared/leads}}),
usual AS (
    SELECT person_id, name FROM credits WHERE name IS NOT NULL GROUP BY person_id, name
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY count(DISTINCT release_id) DESC, name) = 1),
counts AS (
    SELECT person_id, count(DISTINCT name) AS n_spellings,
           count(DISTINCT release_id) FILTER (kind = 'director') AS directed,
           count(DISTINCT release_id) FILTER (kind = 'full') AS acted,
           count(DISTINCT release_id) FILTER (kind = 'main') AS starred
    FROM credits WHERE person_id IS NOT NULL GROUP BY person_id)
SELECT person_id, name, n_spellings, greatest(count(name) OVER (PARTITION BY name) - 1, 0) AS n_namesakes,
       directed, acted, starred
FROM counts LEFT JOIN usual USING (person_id)
