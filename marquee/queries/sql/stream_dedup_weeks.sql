-- Of the items that arrive in one batch, the first is admitted.
SELECT release_id, year, week, item_id, takings, takings_cumul
FROM {{clean_chart_items}} ANTI JOIN week_docs USING (release_id, year, week)
QUALIFY item_id = min(item_id) OVER (PARTITION BY release_id, year, week)
