SELECT release_id, title, distributor, director.name AS director_name, if(isnan(rating), NULL, rating) AS rating,
       budget, release_date, country_origin,
       if(running_time >= 0, format('{} h {} mins', running_time // 60, running_time % 60), NULL) AS duration,
       format('${:,}.00', total_domestic) AS domestic_text, format('${:,}.00', total_world) AS world_text,
       trunc(total_domestic::DOUBLE / nullif(total_world, 0) * 100)::BIGINT AS share_pct,
       if(len(genres) = 0, '', array_to_string(genres, ', ')) AS genres_text
FROM {{shared/history}} WHERE position = 1
