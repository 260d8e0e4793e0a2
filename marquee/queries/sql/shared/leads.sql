SELECT unnest(main_cast).actor_id AS actor_id, unnest(main_cast).name AS name, * FROM week_docs
