SELECT year, week, count(*) AS n_rows, count(item_id) AS appended, count(DISTINCT release_id) AS n_releases,
       sum(takings)::BIGINT AS takings, max(takings_cumul) AS max_cumul
FROM (FROM week_docs UNION ALL BY NAME FROM {{clean_chart_items}})
GROUP BY year, week
