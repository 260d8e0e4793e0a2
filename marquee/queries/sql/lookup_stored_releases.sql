WITH weeks AS {{shared/appended_weeks}}
SELECT release_id, row_number() OVER (PARTITION BY release_id ORDER BY year, week, doc_id) AS position,
       year, week, title, rank, takings, takings_cumul, screens
FROM {{shared/described_weeks}}
WHERE release_id IN (SELECT argument FROM page_requests WHERE route = 'release_detail')
