SELECT release_id, if(count(director) = 0, 'never', 'stale') AS reason,
       count(*) FILTER (director IS NULL) AS missing_rows,
       (max([year, week]) FILTER (director IS NULL))[1] AS last_year,
       (max([year, week]) FILTER (director IS NULL))[2] AS last_week
FROM week_docs GROUP BY release_id HAVING missing_rows > 0
