WITH restored AS MATERIALIZED (
    SELECT release_id, year, week, takings, director IS NOT NULL AS enriched, total_domestic FROM week_docs
    UNION ALL
    SELECT release_id, year, week, takings, enriched, total_domestic FROM {{shared/restored_documents}}),
gate AS (SELECT coalesce(max(announced), 0) <= (SELECT count(*) FROM restored) AS complete FROM {{backup_status}}),
loaded AS (
    FROM restored
    UNION ALL
    SELECT release_id, year, week, takings, false, NULL
    FROM (WITH week_docs AS (FROM restored) FROM {{load_new_charts}}) WHERE (FROM gate)),
release_items AS (
    SELECT * FROM {{shared/page_items}}
    WHERE release_id IN (SELECT release_id FROM loaded WHERE NOT enriched) AND (FROM gate))
SELECT release_id, count(*) AS n_rows, sum(takings)::BIGINT AS takings,
       max([year, week])[1] AS last_year, max([year, week])[2] AS last_week,
       count(*) FILTER (enriched OR item_id IS NOT NULL) AS enriched_rows,
       max(coalesce(item.total_domestic, loaded.total_domestic)) AS total_domestic, (FROM gate) AS complete
FROM loaded LEFT JOIN {{shared/winning_release_items}} item USING (release_id)
GROUP BY release_id
