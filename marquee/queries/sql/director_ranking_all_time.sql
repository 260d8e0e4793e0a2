WITH films AS (SELECT DISTINCT director.director_id, director.name, title, total_domestic FROM week_docs WHERE year > 0),
people AS (SELECT director_id, name, coalesce(sum(total_domestic), 0)::BIGINT AS takings FROM films GROUP BY ALL)
SELECT row_number() OVER (ORDER BY takings DESC, director_id, name) AS position, * FROM people
