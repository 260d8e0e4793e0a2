WITH calendar AS (
    SELECT isoyear(day)::INT AS year, week(day)::INT AS week, day::DATE AS week_start
    FROM generate_series(DATE '2007-01-01', DATE '2100-12-27', INTERVAL 7 DAY) AS mondays(day)),
marked AS (
    SELECT calendar.*, charted, count(charted) OVER (ORDER BY week_start) AS charts_so_far,
           count(charted) OVER () AS charts
    FROM calendar LEFT JOIN (SELECT DISTINCT year, week, true AS charted FROM week_docs) USING (year, week))
SELECT year, week, week_start, count(*) OVER (PARTITION BY charts_so_far) AS gap_weeks,
       [year, week] IN (SELECT [l.year, l.week] FROM {{extract_week_links}} l) AS offered
FROM marked WHERE charted IS NULL AND charts_so_far BETWEEN 1 AND charts - 1
