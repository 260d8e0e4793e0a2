WITH titled AS (SELECT release_id, year, title, max(takings_cumul) AS cumul FROM week_docs GROUP BY ALL),
straddling AS (
    SELECT release_id, max(year) AS year, arg_min(cumul, year) AS earlier
    FROM titled GROUP BY release_id HAVING count(*) = 2 AND max(titled.year) = min(titled.year) + 1)
SELECT release_id, year, sum(cumul - coalesce(earlier, 0))::BIGINT AS takings
FROM titled LEFT JOIN straddling USING (release_id, year) GROUP BY ALL
