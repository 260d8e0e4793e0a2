WITH typed AS (
    SELECT TRY_CAST(regexp_extract(coalesce(argument, '0'), '^ *([+-]?[0-9]+) *$', 1) AS INT) AS year
    FROM page_requests WHERE route = 'release_ranking'),
demand AS (SELECT if(year < 2007, 0, year) AS period, count(*) AS requests FROM typed GROUP BY ALL)
SELECT period, position, release_id, takings, requests
FROM (SELECT year AS period, * FROM {{release_ranking_every_year}}
      UNION ALL BY NAME SELECT 0 AS period, * FROM {{shared/all_time_ranking}})
JOIN demand USING (period) WHERE position <= 10
