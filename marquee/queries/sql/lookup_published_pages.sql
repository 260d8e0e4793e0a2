WITH asked AS (
    SELECT kind, page_key, if(kind = 'release', '', coalesce(name, '')) AS name, count(*) AS views
    FROM page_views WHERE kind IN ('release', 'actor', 'director') AND page_key IS NOT NULL GROUP BY ALL)
SELECT kind, page_key, name, views, n_listed IS NOT NULL AS found, share_pct, n_listed, first_listed, n_points, takings
FROM asked LEFT JOIN {{shared/page_summaries}} USING (kind, page_key, name)
