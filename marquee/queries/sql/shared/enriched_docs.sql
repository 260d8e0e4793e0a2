-- week_docs after the winners among release_items have overwritten their releases.
SELECT d.doc_id, d.release_id, i.item_id,
       if(i.item_id IS NULL, d.title, i.title) AS title,
       if(i.item_id IS NULL, if(isnan(d.rating), NULL, d.rating), i.rating) AS rating,
       if(i.item_id IS NULL, d.running_time, i.running_time) AS running_time,
       if(i.item_id IS NULL, d.budget, i.budget) AS budget,
       if(i.item_id IS NULL, d.genres, i.genres) AS genres,
       if(i.item_id IS NULL, d.total_domestic, i.total_domestic) AS total_domestic,
       if(i.item_id IS NULL, d.total_world, i.total_world) AS total_world,
       if(i.item_id IS NULL, d.director.name, i.director_name) AS director_name,
       if(i.item_id IS NULL, len(d.full_cast)::INT, i.n_cast) AS n_cast,
       if(i.item_id IS NULL, len(d.main_cast)::INT, i.n_main) AS n_main
FROM week_docs d LEFT JOIN {{shared/winning_release_items}} i USING (release_id)
