WITH shown AS (FROM week_docs WHERE year > 0)
SELECT release_id, title, release_date, takings, position
FROM {{shared/all_time_ranking}} JOIN {{shared/release_labels}} USING (release_id)
