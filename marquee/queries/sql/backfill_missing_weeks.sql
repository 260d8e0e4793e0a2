WITH index_pages AS (FROM archive_index_pages), chart_pages AS (FROM archive_chart_pages)
SELECT * EXCLUDE (url, row_no, page_id)
FROM {{shared/current_chart_rows}} SEMI JOIN {{extract_week_links}} USING (year, week) ANTI JOIN week_docs USING (year, week)
WHERE [year, week] < (SELECT max([stored.year, stored.week]) FROM week_docs stored)
