WITH shown AS (FROM week_docs WHERE year = 2022)
SELECT release_id, title, release_date, takings, format('${:,}.00', takings) AS takings_text, position
FROM {{release_ranking_every_year}} JOIN {{shared/release_labels}} USING (release_id) WHERE year = 2022
