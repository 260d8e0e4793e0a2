WITH headers (kind, page_key, name, share_pct) AS (
    SELECT 'release', release_id, '', share_pct FROM {{publish_release_pages}}
    UNION ALL SELECT 'actor', actor_id, name, share_pct FROM {{publish_cast_pages}}
    UNION ALL SELECT 'director', director_id, name, share_pct FROM {{publish_director_pages}}),
entries (kind, page_key, name, position, listed, takings) AS (
    SELECT 'release', release_id, '', position, actor_id, NULL FROM {{release_cast}}
    UNION ALL SELECT 'actor', actor_id, name, position, release_id, NULL FROM {{cast_filmography}}
    UNION ALL SELECT 'director', director_id, name, position, release_id, NULL FROM {{director_filmography}}
    UNION ALL SELECT 'release', release_id, '', NULL, NULL, amount FROM {{release_series}} WHERE metric = 'takings'
    UNION ALL SELECT 'actor', actor_id, name, NULL, NULL, takings FROM {{cast_evolution}}
    UNION ALL SELECT 'director', director_id, name, NULL, NULL, takings FROM {{director_evolution}})
SELECT kind, page_key, name, share_pct, count(position) AS n_listed, min(listed) FILTER (position = 1) AS first_listed,
       count(takings) AS n_points, coalesce(sum(takings), 0)::BIGINT AS takings
FROM headers LEFT JOIN entries USING (kind, page_key, name) GROUP BY ALL
