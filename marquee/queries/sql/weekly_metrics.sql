WITH weeks AS (
    SELECT release_id, date_trunc('week', shown_at)::DATE AS monday, sum(takings)::BIGINT AS takings,
           count(DISTINCT cinema_id) AS screens
    FROM {{shared/counted_reports}} WHERE release_id IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY monday ORDER BY takings DESC, release_id) AS rank,
           sum(takings) OVER (PARTITION BY release_id ORDER BY monday)::BIGINT AS takings_cumul,
           min(monday) OVER (PARTITION BY release_id) AS opened
    FROM weeks)
SELECT now.release_id, isoyear(now.monday)::INT AS year, week(now.monday)::INT AS week, now.takings, now.screens,
       now.takings_cumul, now.rank, ((now.monday - now.opened) // 7 + 1)::INT AS n_weeks,
       was.rank AS rank_last_week, now.screens - was.screens AS screens_diff,
       100 * (now.takings - was.takings) / nullif(was.takings, 0) AS takings_diff_pct
FROM ranked now LEFT JOIN ranked was ON was.release_id = now.release_id AND was.monday = now.monday - 7
