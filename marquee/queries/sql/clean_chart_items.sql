SELECT * EXCLUDE (fetched_at, raw, unreadable) FROM {{shared/checked_chart_items}} WHERE len(unreadable) = 0
