WITH RECURSIVE costars AS {{shared/costars}},
actors AS (SELECT actor_id, count(*) AS n_costars, count(*) OVER () AS n FROM costars GROUP BY actor_id),
scores AS (
    SELECT 0 AS step, actor_id, n_costars, 1 / n AS score FROM actors
    UNION ALL
    SELECT step + 1, actors.actor_id, actors.n_costars, 0.15::DOUBLE / n + 0.85 * sum(score / scores.n_costars)
    FROM scores JOIN costars USING (actor_id) JOIN actors ON actors.actor_id = costar_id
    WHERE step < 20 GROUP BY step, actors.actor_id, actors.n_costars, n)
SELECT actor_id, n_costars, score FROM scores WHERE step = 20
