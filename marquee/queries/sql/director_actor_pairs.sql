WITH shared AS (
    SELECT DISTINCT director.director_id, actor_id, release_id FROM {{shared/leads}} WHERE director.director_id <> actor_id),
releases AS (
    SELECT release_id, max(takings_cumul) AS cumul, min(year) AS opened, max(year) AS closed FROM week_docs GROUP BY ALL)
SELECT director_id, actor_id, count(*) AS n_releases, sum(cumul)::BIGINT AS takings, min(opened) AS first_year,
       max(closed) AS last_year, row_number() OVER (PARTITION BY director_id ORDER BY sum(cumul) DESC, actor_id) AS position
FROM shared JOIN releases USING (release_id) GROUP BY director_id, actor_id HAVING count(*) >= 2
