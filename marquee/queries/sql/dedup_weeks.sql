SELECT release_id, year, week, doc_id, title, takings, takings_cumul, count(*) OVER copies AS copies,
       (sum(takings) OVER copies - takings)::BIGINT AS excess_takings,
       count(DISTINCT (takings, takings_cumul)) OVER copies > 1 AS revised
FROM week_docs WINDOW copies AS (PARTITION BY release_id, year, week) QUALIFY doc_id = max(doc_id) OVER copies
