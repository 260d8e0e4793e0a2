SELECT item.year, item.week, count(*) AS n_items, count(DISTINCT release_id) AS n_releases,
       item.year >= mark.year AND item.week > mark.week AS legacy_rule
FROM {{shared/checked_chart_items}} item JOIN {{high_water_mark}} mark ON [item.year, item.week] > [mark.year, mark.week]
WHERE item.year IS NOT NULL AND item.week IS NOT NULL GROUP BY ALL
