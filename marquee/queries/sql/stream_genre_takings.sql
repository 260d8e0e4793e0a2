WITH listed AS (
    SELECT date_trunc('month', shown_at)::DATE AS month_start, takings,
           unnest(if(len(genres) > 0, list_distinct(genres), ['Inconnu'])) AS genre
    FROM {{shared/counted_reports}} LEFT JOIN {{shared/release_table}} USING (release_id))
SELECT month_start, genre, count(*) AS n_reports, sum(takings)::BIGINT AS takings FROM listed GROUP BY ALL
