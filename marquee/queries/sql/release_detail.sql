SELECT doc_id, release_id, position, year, week, title, rank, takings, takings_cumul, screens
FROM {{shared/history}} WHERE release_id IN (SELECT argument FROM page_requests WHERE route = 'release_detail')
