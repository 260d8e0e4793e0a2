SELECT doc_id, release_id, year, week, title, takings, genres, director IS NOT NULL AS enriched,
       coalesce(isnan(rating), false) AS unscored, len(full_cast)::INT AS n_cast,
       full_cast[1].name AS first_actor, count(*) OVER () AS announced
FROM week_docs
