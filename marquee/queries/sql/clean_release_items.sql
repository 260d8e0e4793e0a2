SELECT item_id, release_id, title, rating, release_date, running_time, genres, total_domestic, total_world,
       budget, country_origin, summary, poster
FROM {{shared/checked_release_items}} WHERE len(unreadable) = 0
