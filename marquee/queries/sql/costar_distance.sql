WITH RECURSIVE costars AS {{shared/costars}},
actors AS (
    SELECT actor_id, count(DISTINCT release_id) AS n_releases FROM {{shared/leads}} WHERE actor_id IS NOT NULL GROUP BY ALL),
reached(actor_id, distance, via_id) USING KEY (actor_id) AS (
    (SELECT actor_id, 0, NULL::VARCHAR FROM actors ORDER BY n_releases DESC, actor_id LIMIT 1)
    UNION ALL
    SELECT costar_id, distance + 1, min(actor_id) FROM reached JOIN costars USING (actor_id)
    WHERE costar_id NOT IN (SELECT actor_id FROM recurring.reached) GROUP BY costar_id, distance)
SELECT actor_id, distance, via_id FROM actors LEFT JOIN reached USING (actor_id)
