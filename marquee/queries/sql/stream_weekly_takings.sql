SELECT date_trunc('week', shown_at)::DATE AS week_start, isoyear(shown_at)::INT AS year, week(shown_at)::INT AS week,
       count(*) AS n_reports, sum(takings)::BIGINT AS takings,
       count(*) FILTER (received_at > shown_at + INTERVAL 168 HOUR) AS n_late
FROM {{shared/counted_reports}} GROUP BY ALL
