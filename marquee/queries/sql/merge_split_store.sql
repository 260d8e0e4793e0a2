WITH winners AS (
    SELECT * FROM {{clean_chart_items}} QUALIFY item_id = max(item_id) OVER (PARTITION BY release_id, year, week)),
weeks AS (
    SELECT release_id, year, week, 'kept' AS action, NULL AS item_id, title, takings, takings_cumul, screens, distributor
    FROM week_docs ANTI JOIN winners USING (release_id, year, week)
    UNION ALL
    SELECT release_id, year, week, if(is_stored, 'updated', 'inserted'), item_id, title, takings, takings_cumul,
           screens, distributor
    FROM winners
    LEFT JOIN (SELECT DISTINCT release_id, year, week, true AS is_stored FROM week_docs) USING (release_id, year, week))
SELECT release_id, year, week, action, item_id, if(asof_year IS NULL, w.title, d.title) AS title,
       takings, takings_cumul, screens, distributor, total_domestic
FROM weeks w LEFT JOIN {{shared/release_table}} d USING (release_id)
