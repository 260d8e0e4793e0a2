SELECT * FROM {{shared/checked_release_items}} WHERE len(unreadable) = 0
QUALIFY item_id = max(item_id) OVER (PARTITION BY release_id)
