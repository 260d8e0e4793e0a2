WITH RECURSIVE marks AS (SELECT DISTINCT release_id, poster, title, director.director_id FROM week_docs),
links AS (
    SELECT a.release_id, b.release_id AS other FROM marks a JOIN marks b USING (poster)
    UNION SELECT a.release_id, b.release_id FROM marks a JOIN marks b USING (title, director_id)),
reach AS (
    SELECT release_id, release_id AS other FROM marks
    UNION SELECT reach.release_id, links.other FROM reach JOIN links ON links.release_id = reach.other)
SELECT release_id, min(other) AS film_id, count(*) AS n_versions, sum(takings)::BIGINT AS film_takings
FROM reach JOIN (SELECT release_id AS other, max(takings_cumul) AS takings FROM week_docs GROUP BY ALL) USING (other)
GROUP BY release_id
