WITH weeks AS (SELECT *, dense_rank() OVER (ORDER BY year, week) AS chart_no FROM {{shared/latest_weeks}}),
starts AS (
    SELECT *, chart_no - 1 IS DISTINCT FROM lag(chart_no) OVER (PARTITION BY release_id ORDER BY chart_no) AS opens
    FROM weeks),
runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY release_id ORDER BY chart_no)::INT AS run_no FROM starts)
SELECT release_id, run_no, min(year) FILTER (opens) AS start_year, min(week) FILTER (opens) AS start_week,
       count(*) AS weeks, sum(runs.takings)::BIGINT AS takings, min(rank) FILTER (rank > 0) AS best_rank,
       max(screens) AS peak_screens, sum(runs.takings) / nullif(min(runs.takings) FILTER (opens), 0) AS legs
FROM runs GROUP BY release_id, run_no
