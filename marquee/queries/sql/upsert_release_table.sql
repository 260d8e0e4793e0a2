WITH known AS {{shared/release_table}},
winners AS (
    FROM {{shared/winning_release_items}}
    JOIN (SELECT release_id, max([year, week]) AS newest FROM week_docs GROUP BY release_id) USING (release_id))
SELECT release_id, 'kept' AS action, NULL::BIGINT AS item_id, title, rating, total_domestic, total_world,
       director_name, asof_year, asof_week
FROM known ANTI JOIN winners USING (release_id)
UNION ALL
SELECT release_id, if(release_id IN (SELECT release_id FROM known), 'updated', 'inserted'), item_id, title,
       rating, total_domestic, total_world, director_name, newest[1], newest[2]
FROM winners
