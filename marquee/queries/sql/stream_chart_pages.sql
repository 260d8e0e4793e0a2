SELECT url, row_no, page_id, release_id, year, week, rank, title, takings, takings_cumul, distributor
FROM {{shared/current_chart_rows}}
