WITH checks AS (
    SELECT doc_id, release_id,
           doc_id > min(doc_id) OVER (PARTITION BY release_id, year, week) AS repeated_week,
           takings_cumul < lag(takings_cumul) OVER (PARTITION BY release_id ORDER BY year, week, doc_id) AS cumul_fell,
           takings_cumul < takings AS cumul_below_takings,
           takings_cumul > total_domestic AS cumul_above_total,
           total_domestic > total_world AS domestic_above_world,
           director IS NOT NULL AND coalesce(len(genres), 0) = 0 AS no_genres,
           doc_id IN (SELECT doc_id FROM (
               SELECT doc_id, actor_id FROM {{shared/leads}} WHERE actor_id IS NOT NULL
               EXCEPT SELECT doc_id, unnest(full_cast).actor_id FROM week_docs)) AS lead_not_in_cast
    FROM week_docs)
SELECT doc_id, finding, release_id
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (doc_id, release_id)) INTO NAME finding VALUE applies) WHERE applies
