WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY release_id) AS size
    FROM (SELECT DISTINCT release_id, unnest(full_cast).actor_id AS actor_id FROM week_docs)
    WHERE actor_id IS NOT NULL QUALIFY size >= 3)
SELECT a.release_id AS release_a, b.release_id AS release_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b USING (actor_id) WHERE a.release_id < b.release_id
GROUP BY a.release_id, b.release_id, a.size, b.size HAVING similarity >= 0.5
