WITH winners AS (
    SELECT * FROM {{clean_chart_items}} QUALIFY item_id = max(item_id) OVER (PARTITION BY release_id, year, week))
SELECT release_id, year, week,
       CASE WHEN item_id IS NULL THEN 'kept' WHEN doc_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       item_id,
       if(item_id IS NULL OR director IS NOT NULL, d.title, i.title) AS title,
       if(item_id IS NULL, d.takings, i.takings) AS takings,
       if(item_id IS NULL, d.takings_cumul, i.takings_cumul) AS takings_cumul,
       if(item_id IS NULL, d.screens, i.screens) AS screens,
       if(item_id IS NULL, d.distributor, i.distributor) AS distributor,
       total_domestic
FROM {{shared/latest_weeks}} d FULL JOIN winners i USING (release_id, year, week)
