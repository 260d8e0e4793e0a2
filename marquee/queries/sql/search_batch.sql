WITH searches AS (
    SELECT route, argument, count(*) AS requests, TRY(regexp_matches('', argument)) IS NOT NULL AS valid
    FROM page_requests
    WHERE route IN ('title_search', 'cast_search', 'director_search') AND argument IS NOT NULL
    GROUP BY route, argument),
texts AS (
    SELECT 'title_search' AS route, title AS text, release_id FROM week_docs
    UNION SELECT 'cast_search', unnest(full_cast).name, release_id FROM week_docs
    UNION SELECT 'director_search', director.name, release_id FROM week_docs)
SELECT s.route, argument, requests, valid, if(valid, count(DISTINCT text), NULL) AS n_texts,
       if(valid, count(DISTINCT release_id), NULL) AS n_releases
FROM searches s LEFT JOIN texts t
  ON t.route = s.route AND (argument <> '' OR s.route = 'title_search') AND regexp_matches(text, if(valid, argument, NULL))
GROUP BY s.route, argument, requests, valid
