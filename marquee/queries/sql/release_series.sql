WITH points AS (
    SELECT release_id, unnest(['takings_cumul', 'takings', 'rank', 'screens']) AS metric, position, week_year,
           unnest([takings_cumul, takings, rank, screens]) AS amount
    FROM {{shared/history}})
SELECT * FROM points QUALIFY bool_and(amount IS NOT NULL) OVER (PARTITION BY release_id, metric)
