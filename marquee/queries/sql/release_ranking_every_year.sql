WITH totals AS (SELECT year, release_id, max(takings_cumul) AS cumul FROM week_docs GROUP BY ALL),
corrected AS (
    SELECT now.year, now.release_id, now.cumul AS year_cumul, coalesce(earlier.cumul, 0) AS carried,
           year_cumul - carried AS takings
    FROM totals now
    LEFT JOIN totals earlier ON earlier.release_id = now.release_id AND earlier.year = now.year - 1 AND now.year >= 2009
    WHERE now.year >= 2007)
SELECT *, row_number() OVER (PARTITION BY year ORDER BY takings DESC, release_id) AS position FROM corrected
