SELECT release_id, year, takings_cumul FROM week_docs
UNION ALL
SELECT release_id, year, takings_cumul FROM {{clean_chart_items}}
