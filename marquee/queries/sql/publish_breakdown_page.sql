SELECT 'genre' AS chart, position, genre AS label, NULL::DOUBLE AS x, takings::DOUBLE AS amount
FROM {{takings_by_genre}} WHERE period = 2022
UNION ALL
SELECT 'rating', position, status, rating, mean_takings FROM {{takings_by_rating}} WHERE period = 2022
UNION ALL
SELECT 'week', row_number() OVER (ORDER BY week), NULL, week, takings FROM {{takings_by_week}} WHERE period = 2022
UNION ALL
SELECT 'distributor', position, distributor, NULL, takings FROM {{takings_by_distributor}} WHERE period = 2022
