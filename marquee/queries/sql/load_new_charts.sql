SELECT * EXCLUDE (url, row_no, page_id)
FROM {{shared/current_chart_rows}} SEMI JOIN {{extract_week_links}} USING (year, week)
WHERE [year, week] > (SELECT [mark.year, mark.week] FROM {{high_water_mark}} mark)
