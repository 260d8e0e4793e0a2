SELECT release_id, max(takings_cumul) AS takings,
       row_number() OVER (ORDER BY max(takings_cumul) DESC, release_id) AS position
FROM week_docs WHERE year > 0 GROUP BY release_id
