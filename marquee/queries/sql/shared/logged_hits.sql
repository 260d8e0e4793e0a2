-- The hits of the logged searches in week_docs, ignoring case.
WITH searches AS (
    SELECT DISTINCT route, argument, TRY(regexp_matches('', argument)) IS NOT NULL AS valid
    FROM page_requests WHERE argument <> '' OR route = 'title_search')
SELECT route, argument,
       row_number() OVER (PARTITION BY route, argument ORDER BY label, page_key NULLS FIRST) AS position, page_key, label
FROM searches JOIN {{shared/search_entries}} USING (route)
WHERE regexp_matches(label, if(valid, argument, NULL), 'i')
