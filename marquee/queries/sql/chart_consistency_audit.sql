WITH calendar AS (
    SELECT isoyear(day) AS year, week(day) AS week, day::DATE AS monday
    FROM generate_series(DATE '1900-01-01', DATE '2200-01-01', INTERVAL 7 DAY) AS mondays(day)),
weeks AS (FROM {{shared/latest_weeks}} JOIN calendar USING (year, week)),
compared AS (
    SELECT now.doc_id, now.release_id, now.year, now.week,
           unnest(['rank_last_week', 'screens_diff', 'takings_diff_pct']) AS field,
           unnest([now.rank_last_week, now.screens_diff, now.takings_diff_pct]) AS published,
           unnest([nullif(was.rank, 0), now.screens - was.screens,
                   100 * (now.takings - was.takings) / nullif(was.takings, 0)]) AS recomputed
    FROM weeks now JOIN weeks was ON was.release_id = now.release_id AND was.monday = now.monday - 7)
SELECT * FROM compared WHERE abs(published - recomputed) > 0.1
