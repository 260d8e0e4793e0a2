SELECT * FROM {{clean_chart_items}}
