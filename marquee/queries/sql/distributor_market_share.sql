WITH kept AS {{shared/latest_weeks}},
weeks AS (
    SELECT coalesce(distributor, 'Inconnu') AS distributor, year, week, sum(kept.takings)::BIGINT AS takings,
           count(*) AS n_releases, first(release_id ORDER BY kept.takings DESC, release_id) AS top_release_id
    FROM kept GROUP BY ALL)
SELECT distributor, year, week, takings, n_releases,
       takings / nullif(sum(takings) OVER (PARTITION BY year, week), 0) AS share,
       sum(takings) OVER (PARTITION BY distributor, year ORDER BY week)::BIGINT AS ytd_takings,
       ytd_takings / nullif(sum(takings) OVER (PARTITION BY year ORDER BY week), 0) AS ytd_share, top_release_id
FROM weeks
