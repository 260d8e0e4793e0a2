-- The documents in `weeks` after the winners among release_items, with the details that pages and searches show.
WITH casts AS (
    SELECT item_id,
           coalesce(list({name: name, actor_id: person_id, role: role, img_link: img_link} ORDER BY position)
                    FILTER (section = 'full_cast'), []) AS full_cast,
           coalesce(list({name: name, actor_id: person_id, img_link: img_link} ORDER BY position)
                    FILTER (section = 'main_cast'), []) AS main_cast,
           first({name: name, director_id: person_id}) FILTER (section = 'director') AS director
    FROM {{clean_release_people}} GROUP BY item_id),
winners AS (
    SELECT release_id, title, release_date, genres, total_domestic, total_world, poster, director, full_cast, main_cast
    FROM {{shared/winning_release_items}} JOIN casts USING (item_id))
FROM weeks ANTI JOIN winners USING (release_id)
UNION ALL BY NAME
SELECT doc_id, year, week, week_year, rank, takings, takings_cumul, screens, winners.*
FROM weeks JOIN winners USING (release_id)
