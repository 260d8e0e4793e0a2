WITH films AS (SELECT DISTINCT actor_id, name, title, total_domestic FROM {{shared/leads}} WHERE year > 0),
people AS (SELECT actor_id, name, coalesce(sum(total_domestic), 0)::BIGINT AS takings FROM films GROUP BY ALL)
SELECT row_number() OVER (ORDER BY takings DESC, actor_id, name) AS position, * FROM people
