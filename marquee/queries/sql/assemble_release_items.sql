SELECT release_id, title_id, title, rating, genres, release_date, running_time, total_domestic, total_world,
       summary, poster, country_origin, budget, director.name AS director_name, director.director_id,
       len(full_cast)::INT AS n_cast, len(main_cast)::INT AS n_main
FROM {{shared/page_items}}
