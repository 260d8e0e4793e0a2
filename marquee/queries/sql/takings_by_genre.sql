SELECT period, genre, sum(amount)::BIGINT AS takings,
       row_number() OVER (PARTITION BY period ORDER BY sum(amount) DESC, genre) AS position
FROM (SELECT period, unnest(genres) AS genre, takings AS amount FROM {{shared/period_docs}})
GROUP BY period, genre
