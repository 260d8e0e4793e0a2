SELECT period, row_number() OVER (PARTITION BY period ORDER BY sum(docs.takings) DESC, distributor) AS position,
       distributor, sum(docs.takings)::BIGINT AS takings
FROM {{shared/period_docs}} docs GROUP BY period, distributor
QUALIFY position <= 50 AND distributor IS DISTINCT FROM 'N/A'
