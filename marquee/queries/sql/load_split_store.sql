WITH weeks AS (
    SELECT doc_id, release_id, year, week, takings, title FROM week_docs
    UNION ALL
    SELECT (SELECT coalesce(max(doc_id), 0) FROM week_docs) + row_number() OVER (ORDER BY item_id),
           release_id, year, week, takings, title
    FROM {{clean_chart_items}}),
winners AS {{shared/winning_release_items}},
details AS (
    SELECT release_id AS described, item_id, title, total_domestic, director_name FROM winners
    UNION ALL
    SELECT release_id, NULL, title, total_domestic, director_name
    FROM {{shared/release_table}} ANTI JOIN winners USING (release_id))
SELECT doc_id, release_id, year, week, takings, item_id, if(described IS NULL, w.title, d.title) AS title,
       total_domestic, director_name
FROM weeks w LEFT JOIN details d ON release_id = described
