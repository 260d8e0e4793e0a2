WITH years AS (
    SELECT release_id, year, max(takings_cumul) AS cumul, sum(takings)::BIGINT AS week_sum FROM week_docs GROUP BY ALL),
rules AS (
    SELECT release_id, year, count(*) OVER (PARTITION BY release_id) AS n_years,
           cumul - coalesce((SELECT arg_max(e.cumul, e.year) FROM years e
                             WHERE e.release_id = y.release_id AND e.year < y.year), 0) AS gain,
           coalesce(ranked.takings, cumul) AS ranking_value, evolved.takings AS evolution_value, week_sum
    FROM years y JOIN {{shared/evolution_values}} evolved USING (release_id, year)
    LEFT JOIN {{release_ranking_every_year}} ranked USING (release_id, year))
SELECT *, gain = ranking_value AND gain = evolution_value AS agree FROM rules WHERE n_years >= 2
