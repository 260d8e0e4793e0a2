WITH releases AS (
    SELECT period, release_id, rating AS score, sum(takings) AS takings FROM {{shared/period_docs}} GROUP BY ALL)
SELECT period, row_number() OVER (PARTITION BY period ORDER BY score IS NULL DESC, isnan(score) DESC, score) AS position,
       CASE WHEN score IS NULL THEN 'unknown' WHEN isnan(score) THEN 'unscored' ELSE 'scored' END AS status,
       if(isnan(score), NULL, score) AS rating, count(*) AS n_releases, avg(takings) AS mean_takings
FROM releases GROUP BY period, score
