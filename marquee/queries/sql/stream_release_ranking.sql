WITH loaded AS {{shared/loaded_docs}}
SELECT year, position, release_id, takings
FROM (WITH week_docs AS (FROM loaded) FROM {{release_ranking_every_year}}) WHERE position <= 100
